-- uses: silver_unified_orders
SELECT strftime(order_timestamp, '%Y%m%d')::INT AS order_date_key, source_channel,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
    count(DISTINCT master_user_id) AS customer_count
FROM silver_unified_orders
GROUP BY ALL
