-- uses: orders_latest, silver_users_scd
WITH versions AS (SELECT *, if(loyalty_id IS NULL, 'non_member', 'member') AS status FROM silver_users_scd)
SELECT date_trunc('month', created_at)::DATE AS order_month, coalesce(past.status, 'unknown') AS status_then,
    coalesce(present.status, 'unknown') AS status_now, count(*) AS order_count,
    count(DISTINCT o.user_id) AS account_count,
    coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM orders_latest o
LEFT JOIN versions past ON past.user_id = o.user_id
    AND past.effective_date <= created_at AND created_at < coalesce(past.end_date, 'infinity')
LEFT JOIN versions present ON present.user_id = o.user_id AND present.is_current
WHERE created_at IS NOT NULL
GROUP BY ALL
