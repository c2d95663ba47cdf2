-- uses: customer_records_cleanse
WITH states AS (
    SELECT *, [name, email, phone_number, loyalty_id, address] AS state FROM customer_records_cleanse
    WHERE record_type = 'account'
    QUALIFY received_at = max(received_at) OVER (PARTITION BY user_id, changed_at)
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY changed_at)
)
SELECT user_id, (row_number() OVER history)::INT AS version_no, name, email, phone_number, loyalty_id, address,
    changed_at AS effective_date, lead(changed_at) OVER history AS end_date, end_date IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
