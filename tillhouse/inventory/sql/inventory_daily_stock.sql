-- uses: silver_inventory_snapshots
WITH carried AS (
    SELECT * FROM silver_inventory_snapshots
    JOIN (SELECT DISTINCT snapshot_time::DATE AS stock_date FROM silver_inventory_snapshots)
        ON snapshot_time::DATE <= stock_date
    QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY store_id, product_id, stock_date)
)
SELECT product_id, stock_date, count(*) AS store_count, sum(stock_qty)::BIGINT AS total_stock,
    count(*) FILTER (stock_qty = 0) AS empty_stores,
    count(*) FILTER (snapshot_time::DATE < stock_date) AS carried_stores
FROM carried
GROUP BY ALL
