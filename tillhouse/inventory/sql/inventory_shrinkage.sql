-- uses: inventory_movement, sold_items
SELECT *, previous_qty - units_sold AS expected_qty, greatest(expected_qty - stock_qty, 0) AS loss_qty,
    greatest(stock_qty - expected_qty, 0) AS gain_qty
FROM (
    SELECT m.* EXCLUDE (stock_change), coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM inventory_movement m LEFT JOIN sold_items s ON s.store_id = m.store_id AND s.product_id = m.product_id
        AND created_at >= previous_time AND created_at < snapshot_time
    GROUP BY ALL
)
