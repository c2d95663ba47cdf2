-- uses: silver_users_scd@early, silver_users_scd
SELECT user_id, effective_date, n.end_date, n.is_current, n.name, n.email, n.phone_number, n.loyalty_id, n.address,
    CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN s.is_current AND NOT n.is_current THEN 'expired'
        WHEN (n.end_date, n.name, n.email, n.phone_number, n.loyalty_id, n.address) IS DISTINCT FROM
            (s.end_date, s.name, s.email, s.phone_number, s.loyalty_id, s.address) THEN 'repaired'
        ELSE 'kept' END AS outcome
FROM silver_users_scd n LEFT JOIN silver_users_scd_early s USING (user_id, effective_date)
