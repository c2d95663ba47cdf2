-- uses: scorable_orders, gold_fact_events
SELECT order_id, o.master_user_id, count(DISTINCT ip) AS distinct_ips_last_7d
FROM scorable_orders o LEFT JOIN gold_fact_events e ON e.master_user_id = o.master_user_id
    AND event_timestamp BETWEEN order_timestamp - INTERVAL 168 HOUR AND order_timestamp
GROUP BY ALL
