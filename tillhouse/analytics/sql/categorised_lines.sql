-- uses: silver_unified_orders
SELECT l.*, date_trunc('month', order_timestamp)::DATE AS order_month, product_name,
    coalesce(category, 'unknown') AS category
FROM silver_unified_orders l LEFT JOIN gold_dim_products USING (product_id)
