"""Silver layer: cleansing, deduplication and unification of customers, orders, products and events."""
