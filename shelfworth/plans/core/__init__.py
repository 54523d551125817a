"""Business logic for the raw item, movement, price and stock tables, shared by all plans."""
