"""General-purpose DataFrame operators that Spark does not provide, composed from its built-in operations."""
