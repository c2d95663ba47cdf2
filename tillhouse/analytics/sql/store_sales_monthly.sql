-- uses: orders_latest, gold_dim_stores
WITH monthly AS (
    SELECT store_id, date_trunc('month', created_at)::DATE AS order_month, coalesce(city, 'unknown') AS city,
        count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM orders_latest LEFT JOIN gold_dim_stores USING (store_id)
    WHERE store_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT *,
    (SELECT sum(revenue) FROM monthly
        WHERE store_id = m.store_id AND order_month BETWEEN date_trunc('year', m.order_month) AND m.order_month
    ) AS year_to_date_revenue,
    revenue / (SELECT nullif(revenue, 0) FROM monthly
        WHERE store_id = m.store_id AND order_month = m.order_month - INTERVAL 1 MONTH) - 1 AS growth,
    revenue / nullif(sum(revenue) OVER (PARTITION BY city, order_month), 0) AS city_share
FROM monthly m
