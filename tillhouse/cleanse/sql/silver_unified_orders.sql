-- uses: orders_with_master, gold_dim_products
-- open: raw_payload
WITH listed AS (
    SELECT doc_id, min(product_id) AS product_id
    FROM marketplace_orders m JOIN gold_dim_products p
        ON lower(p.product_name) = lower(nullif(trim(regexp_replace(m.product_name, '[ \t\r\n]+', ' ', 'g'), ' '), ''))
    GROUP BY doc_id
)
SELECT o.order_id, coalesce(item_id, -1) AS item_id, master_user_id,
    coalesce(i.product_id, listed.product_id) AS product_id, o.store_id, o.order_timestamp,
    if(i.item_id IS NULL, o.total_amount, TRY_CAST(i.quantity * price::DECIMAL(28, 2) AS DECIMAL(18, 2)))
        AS total_amount,
    if(c.doc_id IS NULL, i.quantity, 1) AS quantity, o.source_channel
FROM orders_with_master o
JOIN orders_conformed c USING (order_id)
LEFT JOIN order_items i ON i.order_id::VARCHAR = o.order_id
LEFT JOIN listed USING (doc_id)
WHERE o.order_timestamp IS NOT NULL
