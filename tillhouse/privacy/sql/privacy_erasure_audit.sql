-- uses: gold_dim_users, privacy_subjects
-- open: logged_at
WITH judged AS (
    SELECT request_id, requested_at, master_user_id,
        CASE WHEN master_user_id IS NULL THEN 'unknown_subject'
            WHEN row_number() OVER (PARTITION BY master_user_id ORDER BY requested_at, request_id) = 1 THEN 'applied'
            ELSE 'repeat' END AS status
    FROM privacy_subjects WHERE kind = 'erasure'
)
SELECT *,
    (SELECT count(*) FROM gold_dim_users WHERE master_user_id = j.master_user_id AND status = 'applied')
        AS versions_redacted,
    (SELECT count(*) FROM account_masters WHERE master_user_id = j.master_user_id AND status = 'applied')
        AS accounts_covered
FROM judged j
