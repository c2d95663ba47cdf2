-- uses: orders_conformed@early, orders_conformed
WITH fresh AS (SELECT * FROM orders_conformed WHERE strftime(order_timestamp, '%Y-%m') = '2025-01')
SELECT order_id, order_timestamp, total_amount, source_channel, true AS reprocessed FROM fresh
UNION ALL
SELECT order_id, order_timestamp, total_amount, source_channel, false
FROM orders_conformed_early ANTI JOIN fresh USING (order_id)
WHERE strftime(order_timestamp, '%Y-%m') <> '2025-01'
