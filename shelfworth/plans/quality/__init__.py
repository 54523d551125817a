"""Data quality checks and fallbacks for input errors that distort the holding result."""
