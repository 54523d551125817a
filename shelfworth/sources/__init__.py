"""Data sources and sinks: input tables, output tables, delimited files and scratch storage."""
