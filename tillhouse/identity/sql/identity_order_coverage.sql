-- uses: orders_with_master, silver_identity_resolution
WITH kinds AS (SELECT master_user_id, list(identifier_type) AS held FROM silver_identity_resolution GROUP BY ALL)
SELECT date_trunc('month', order_timestamp)::DATE AS order_month, source_channel, count(*) AS order_count,
    count(master_user_id) AS identified_orders, count(*) FILTER (list_contains(held, 'user_id')) AS account_orders,
    count(*) FILTER (list_contains(held, 'loyalty_id')) AS member_orders,
    count(master_user_id) / count(*) AS identified_share
FROM orders_with_master LEFT JOIN kinds USING (master_user_id)
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
