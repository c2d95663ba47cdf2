-- uses: silver_users_scd
WITH deleted AS (
    SELECT user_id, min(extracted_at) AS deleted_at
    FROM (SELECT user_id, max(extracted_at) AS last_seen FROM user_extracts GROUP BY user_id)
    JOIN (SELECT DISTINCT extracted_at FROM user_extracts WHERE full_extract) ON extracted_at > last_seen
    GROUP BY user_id
)
SELECT v.* REPLACE (
    if(v.is_current AND deleted_at IS NOT NULL, greatest(deleted_at, effective_date), v.end_date) AS end_date,
    v.is_current AND deleted_at IS NULL AS is_current
)
FROM silver_users_scd v LEFT JOIN deleted USING (user_id)
