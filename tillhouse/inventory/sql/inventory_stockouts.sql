-- uses: silver_inventory_snapshots
WITH counts AS (
    SELECT *, count(*) FILTER (stock_qty > 0) OVER shelf AS spell_no, lead(snapshot_time) OVER shelf AS next_time
    FROM silver_inventory_snapshots
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_time)
)
SELECT store_id, product_id, min(snapshot_time) AS out_since, count(*) AS zero_counts,
    last(next_time ORDER BY snapshot_time) AS restocked_at,
    (epoch_us(restocked_at) - epoch_us(out_since)) / 3600e6 AS hours_out
FROM counts
WHERE stock_qty = 0
GROUP BY store_id, product_id, spell_no
