SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'user_extracts' AS table_name, user_id::VARCHAR AS key_value, to_json(t) AS content FROM user_extracts t
    UNION ALL SELECT 'order_extracts', order_id::VARCHAR, to_json(t) FROM order_extracts t
    UNION ALL SELECT 'order_items', item_id::VARCHAR, to_json(t) FROM order_items t
    UNION ALL SELECT 'marketplace_orders', mp_order_id, to_json(t) FROM marketplace_orders t
    UNION ALL SELECT 'bronze_events', event_id, to_json(t) FROM bronze_events t
    UNION ALL SELECT 'product_catalog', product_id, to_json(t) FROM product_catalog t
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
