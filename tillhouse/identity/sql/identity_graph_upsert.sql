-- uses: silver_identity_resolution@early, silver_identity_resolution
WITH paired AS (
    SELECT whole.*, stored.master_user_id AS previous,
        first_value(stored.master_user_id) OVER (
            PARTITION BY whole.master_user_id
            ORDER BY stored.master_user_id IS NULL,
                list_position(['loyalty_id', 'email', 'phone', 'user_id'], identifier_type), identifier_value
        ) AS kept
    FROM silver_identity_resolution whole
    LEFT JOIN silver_identity_resolution_early stored USING (identifier_type, identifier_value)
)
SELECT identifier_type, identifier_value, coalesce(kept, master_user_id) AS master_user_id, last_seen_timestamp,
    previous AS previous_master_user_id,
    CASE WHEN previous = kept THEN 'kept' WHEN previous <> kept THEN 'moved'
        WHEN kept IS NOT NULL THEN 'linked' ELSE 'created' END AS outcome
FROM paired
