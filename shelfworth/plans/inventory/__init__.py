"""Inventory analysis: stock availability, allocation and reconciliation of book stock against counts."""
