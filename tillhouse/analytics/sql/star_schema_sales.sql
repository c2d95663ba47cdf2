-- uses: gold_fact_orders
SELECT year(order_timestamp)::INT AS year_no, quarter(order_timestamp)::INT AS quarter_no,
    isodow(order_timestamp) >= 6 AS is_weekend, coalesce(s.city, 'unknown') AS city,
    coalesce(p.category, 'unknown') AS category,
    CASE WHEN u.master_user_id IS NULL THEN 'unknown' WHEN loyalty_id IS NULL THEN 'non_member' ELSE 'member' END
        AS loyalty_status,
    count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM gold_fact_orders f
LEFT JOIN gold_dim_stores s USING (store_id)
LEFT JOIN gold_dim_products p USING (product_id)
LEFT JOIN gold_dim_users u ON u.master_user_id = f.master_user_id AND u.effective_date = f.user_effective_date
GROUP BY ALL
