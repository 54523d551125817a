"""Grouping and join keys shared by the plans."""

BRANCH_ITEM_KEYS = ["sucursal", "codigo"]
BRANCH_ITEM_DAY_KEYS = ["sucursal", "codigo", "fecha"]
