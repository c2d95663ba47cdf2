-- uses: silver_users_cleansed
-- open: user_key, last_updated
WITH states AS (
    SELECT m.master_user_id, m.changed_at,
        [arg_min(name, preference), arg_min(email, preference), arg_min(phone_number, preference),
            arg_min(loyalty_id, preference), arg_min(address, preference)] AS state
    FROM (SELECT DISTINCT master_user_id, changed_at FROM preferred_records) m
    JOIN preferred_records r ON r.master_user_id = m.master_user_id AND r.changed_at <= m.changed_at
    GROUP BY ALL
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY master_user_id ORDER BY changed_at)
)
SELECT master_user_id, state[1] AS name, state[2] AS email, state[3] AS phone_number, state[4] AS loyalty_id,
    state[5] AS address, created_date, changed_at AS effective_date,
    lead(changed_at) OVER (PARTITION BY master_user_id ORDER BY changed_at) AS end_date, end_date IS NULL AS is_current
FROM starts JOIN silver_users_cleansed USING (master_user_id)
