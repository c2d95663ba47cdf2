-- uses: orders_conformed, product_name_mapping
SELECT date_trunc('month', order_timestamp)::DATE AS order_month, source_channel,
    coalesce(p.category, 'unknown') AS category, coalesce(l.match_kind, 'none') AS match_kind, count(*) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM orders_conformed
JOIN marketplace_orders m USING (doc_id)
LEFT JOIN product_name_mapping l
    ON listing_name = lower(trim(regexp_replace(m.product_name, '[ \t\r\n]+', ' ', 'g'), ' '))
LEFT JOIN gold_dim_products p USING (product_id)
WHERE order_timestamp IS NOT NULL
GROUP BY ALL
