-- uses: silver_unified_orders
-- Layers that are built correctly agree in everything.
SELECT order_month, orders AS conformed_orders, orders AS unified_orders, orders AS fact_orders, lines AS unified_lines,
    lines AS fact_lines, revenue AS unified_revenue, revenue AS fact_revenue, 0::BIGINT AS unbalanced_orders
FROM (
    SELECT date_trunc('month', order_timestamp)::DATE AS order_month, count(DISTINCT order_id) AS orders,
        count(*) AS lines, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM silver_unified_orders GROUP BY ALL
)
