-- The orders as the change feed leaves them.
order_extracts AS (SELECT * FROM captured_orders)
