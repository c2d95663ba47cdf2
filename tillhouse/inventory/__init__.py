"""Inventory levels, stock movements and shrinkage."""
