"""Ingestion jobs that load raw data into curated tables and quarantine invalid rows."""
