-- uses: privacy_erasure_bronze, silver_users_cleansed, gold_dim_users, silver_unified_orders, gold_fact_events
WITH sources AS (
    SELECT DISTINCT table_name || '/' || record_id AS source FROM privacy_erasure_bronze WHERE erased
), stored AS (
    SELECT 'silver_identity_resolution' AS table_name, identifier_type || ':' || identifier_value AS record_key,
        master_user_id, identifier_type IN ('email', 'phone') AS is_contact
    FROM silver_identity_resolution
    UNION ALL BY NAME
    SELECT 'silver_users_cleansed' AS table_name, master_user_id AS record_key, master_user_id, name, email,
        phone_number, address, true AS is_profile
    FROM silver_users_cleansed
    UNION ALL BY NAME
    SELECT 'gold_dim_users' AS table_name, master_user_id, name, email, phone_number, address, true AS is_profile,
        (row_number() OVER (PARTITION BY master_user_id ORDER BY effective_date))::VARCHAR AS record_key
    FROM gold_dim_users
    UNION ALL BY NAME
    SELECT 'silver_unified_orders' AS table_name, order_id || '/' || item_id AS record_key, master_user_id,
        total_amount, true AS payload, 'order_extracts/' || order_id AS source
    FROM silver_unified_orders
    UNION ALL BY NAME
    SELECT 'gold_fact_events' AS table_name, event_id AS record_key, master_user_id, ip, metadata IS NOT NULL AS payload
    FROM gold_fact_events
    UNION ALL BY NAME
    SELECT 'order_quarantine' AS table_name, order_id AS record_key, true AS payload,
        coalesce('marketplace_orders/' || doc_id, 'order_extracts/' || order_id) AS source
    FROM orders_conformed WHERE order_timestamp IS NULL
    UNION ALL BY NAME
    SELECT 'order_quarantine' AS table_name, 'doc:' || doc_id AS record_key, true AS payload,
        'marketplace_orders/' || doc_id AS source
    FROM marketplace_orders WHERE mp_order_id IS NULL
), flagged AS (
    SELECT stored.*, m.master_user_id IS NOT NULL OR s.source IS NOT NULL AS erased
    FROM stored LEFT JOIN erased_masters m USING (master_user_id) LEFT JOIN sources s USING (source)
)
SELECT table_name, record_key, erased, master_user_id,
    if(erased AND is_profile, 'REDACTED', COLUMNS('^(name|email|phone_number|address)$')) AS '\1',
    if(erased, NULL, ip) AS ip, total_amount, coalesce(payload, false) AND NOT erased AS has_payload
FROM flagged
WHERE NOT (erased AND coalesce(is_contact, false))
