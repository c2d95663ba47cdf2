SELECT rule_name, missing_value, count(*) AS child_rows
FROM (
    SELECT 'order_user' AS rule_name,
        user_id::VARCHAR AS missing_value FROM order_extracts ANTI JOIN user_extracts USING (user_id)
    UNION ALL SELECT 'order_store', store_id FROM order_extracts ANTI JOIN store_directory USING (store_id)
    UNION ALL SELECT 'item_order', order_id::VARCHAR FROM order_items ANTI JOIN order_extracts USING (order_id)
    UNION ALL SELECT 'item_product', product_id FROM order_items ANTI JOIN product_catalog USING (product_id)
    UNION ALL SELECT 'stock_store', store_id FROM inventory_snapshots ANTI JOIN store_directory USING (store_id)
    UNION ALL SELECT 'stock_product', product_id FROM inventory_snapshots ANTI JOIN product_catalog USING (product_id)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
