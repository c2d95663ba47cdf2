-- uses: silver_inventory_snapshots
SELECT store_id, product_id, max(c.snapshot_time) AS snapshot_time, arg_max(c.stock_qty, c.snapshot_time) AS stock_qty,
    max(c.snapshot_time) FILTER (by_then) AS as_of_snapshot_time,
    arg_max(c.stock_qty, c.snapshot_time) FILTER (by_then) AS as_of_stock_qty
FROM (SELECT *, snapshot_time <= TIMESTAMPTZ '2025-01-15 00:00:00+00' AS by_then FROM silver_inventory_snapshots) c
GROUP BY ALL
