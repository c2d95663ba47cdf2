-- uses: orders_with_master
WITH customers AS (
    SELECT string_agg(DISTINCT source_channel, '+' ORDER BY source_channel) AS channel_set, count(*) AS placed,
        sum(total_amount) AS spent
    FROM orders_with_master WHERE master_user_id IS NOT NULL GROUP BY master_user_id
)
SELECT channel_set, count(*) AS customer_count, coalesce(sum(placed), 0)::BIGINT AS order_count,
    coalesce(sum(spent), 0)::DECIMAL(38, 2) AS revenue, revenue / customer_count AS revenue_per_customer,
    customer_count / (SELECT count(*) FROM customers) AS customer_share
FROM customers
GROUP BY channel_set
