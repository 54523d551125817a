"""Column expressions shared by the plans. All of them run inside the JVM."""
