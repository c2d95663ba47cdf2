-- uses: customer_records_cleanse
SELECT * FROM (
    SELECT record_type, record_id, received_at, user_id,
        unnest([1, 2, 3, 4]) AS type_rank,
        unnest(['loyalty_id', 'email', 'phone', 'user_id']) AS identifier_type,
        unnest([loyalty_id, email, phone_number, user_id::VARCHAR]) AS identifier_value
    FROM customer_records_cleanse
)
WHERE identifier_value IS NOT NULL
