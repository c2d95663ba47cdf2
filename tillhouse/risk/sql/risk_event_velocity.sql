-- uses: scorable_orders, gold_fact_events
SELECT order_id, o.master_user_id, count(event_id) AS event_velocity
FROM scorable_orders o LEFT JOIN gold_fact_events e ON e.master_user_id = o.master_user_id
    AND event_timestamp >= order_timestamp - INTERVAL 10 MINUTE AND event_timestamp < order_timestamp
GROUP BY ALL
