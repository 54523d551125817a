"""Inventory valuation, attribution of value changes, and sales margins."""
