-- uses: customer_records_cleanse
SELECT * FROM customer_records_cleanse
WHERE record_type = 'account'
QUALIFY received_at = max(received_at) OVER (PARTITION BY user_id)
