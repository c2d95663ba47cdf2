-- uses: silver_unified_orders, gold_fact_events
SELECT order_id, item_id, master_user_id, product_id, store_id, total_amount, count(*) AS view_count,
    max(event_timestamp) AS last_viewed_at
FROM silver_unified_orders JOIN gold_fact_events USING (master_user_id, product_id)
WHERE source_channel = 'pos' AND event_type = 'view'
    AND event_timestamp >= order_timestamp - INTERVAL 168 HOUR AND event_timestamp < order_timestamp
GROUP BY ALL
