-- uses: silver_users_cleansed, orders_with_master, gold_fact_events
SELECT master_user_id, name, email, identifiers.*, purchases.*, behaviour.*
FROM silver_users_cleansed u,
LATERAL (
    SELECT count(*) AS identifier_count FROM silver_identity_resolution WHERE master_user_id = u.master_user_id
) identifiers,
LATERAL (
    SELECT count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS total_spend,
        coalesce(list_sort(list(DISTINCT source_channel)), []) AS channels,
        min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
    FROM orders_with_master WHERE master_user_id = u.master_user_id
) purchases,
LATERAL (
    SELECT count(*) AS event_count, count(*) FILTER (event_type = 'view') AS view_count,
        count(*) FILTER (event_type = 'click') AS click_count,
        count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
        max(event_timestamp) AS last_event_at
    FROM gold_fact_events WHERE master_user_id = u.master_user_id
) behaviour
