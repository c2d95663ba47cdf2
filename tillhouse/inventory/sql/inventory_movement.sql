-- uses: silver_inventory_snapshots
SELECT store_id, product_id, snapshot_time, lag(snapshot_time) OVER shelf AS previous_time,
    lag(stock_qty) OVER shelf AS previous_qty, stock_qty, stock_qty::BIGINT - previous_qty AS stock_change
FROM silver_inventory_snapshots
WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_time)
QUALIFY previous_time IS NOT NULL
