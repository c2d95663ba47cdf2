-- uses: silver_unified_orders
SELECT order_id, l.order_timestamp, l.source_channel, count(*) AS line_count,
    coalesce(sum(l.total_amount), 0)::DECIMAL(38, 2) AS revenue, doc_id
FROM silver_unified_orders l JOIN orders_conformed USING (order_id)
GROUP BY ALL
