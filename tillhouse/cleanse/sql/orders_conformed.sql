-- uses: labelled_orders
SELECT order_id::VARCHAR AS order_id, user_id, NULL AS doc_id, store_id, created_at AS order_timestamp, total_amount,
    CASE WHEN label IN ('web', 'pos', 'marketplace') THEN label ELSE 'unknown' END AS source_channel,
    nullif(trim(regexp_replace(shipping_address, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS shipping_address
FROM labelled_orders
UNION ALL
SELECT 'mp:' || mp_order_id, NULL, doc_id, NULL, order_time, amount,
    coalesce('marketplace_' || lower(nullif(trim(regexp_replace(platform, '[ \t\r\n]+', ' ', 'g'), ' '), '')),
        'marketplace'),
    nullif(trim(regexp_replace(shipping_address, '[ \t\r\n]+', ' ', 'g'), ' '), '')
FROM marketplace_orders
WHERE mp_order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mp_order_id ORDER BY inserted_at DESC, doc_id DESC) = 1
