-- uses: orders_latest
SELECT order_id, total_amount, count(item_id) AS line_count,
    coalesce(sum(quantity * price::DECIMAL(28, 2)), 0)::DECIMAL(38, 2) AS lines_total,
    total_amount - lines_total AS difference,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN total_amount IS NULL THEN 'no_total'
        WHEN bool_or(quantity IS NULL OR price IS NULL) THEN 'incomplete_lines'
        WHEN difference <> 0 THEN 'mismatch' END AS finding
FROM orders_latest LEFT JOIN order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING finding IS NOT NULL
