-- uses: orders_at_each_run
WITH monthly AS (
    SELECT run_no AS version_no, date_trunc('month', created_at)::DATE AS order_month, count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM orders_at_each_run WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.revenue - earlier.revenue AS revenue_change
FROM monthly m LEFT JOIN monthly earlier ON earlier.order_month = m.order_month
    AND earlier.version_no = m.version_no - 1
