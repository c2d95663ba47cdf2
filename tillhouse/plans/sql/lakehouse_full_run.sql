-- uses: gold_fact_orders
SELECT date_trunc('month', order_timestamp)::DATE AS order_month, source_channel,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count, count(DISTINCT master_user_id) AS customer_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM gold_fact_orders
GROUP BY ALL
