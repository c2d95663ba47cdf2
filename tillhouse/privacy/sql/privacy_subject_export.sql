-- uses: privacy_subjects, gold_dim_users, silver_unified_orders, gold_fact_events
-- open: record_json
SELECT * FROM (
    SELECT master_user_id, 'silver_identity_resolution' AS table_name,
        identifier_type || ':' || identifier_value AS record_key, last_seen_timestamp AS record_time
    FROM silver_identity_resolution
    UNION ALL
    SELECT master_user_id, 'gold_dim_users',
        (row_number() OVER (PARTITION BY master_user_id ORDER BY effective_date))::VARCHAR, effective_date
    FROM gold_dim_users
    UNION ALL
    SELECT master_user_id, 'silver_unified_orders', order_id || '/' || item_id,
        order_timestamp FROM silver_unified_orders
    UNION ALL
    SELECT master_user_id, 'gold_fact_events', event_id, event_timestamp FROM gold_fact_events
)
WHERE master_user_id IN (SELECT master_user_id FROM privacy_subjects WHERE kind = 'access')
