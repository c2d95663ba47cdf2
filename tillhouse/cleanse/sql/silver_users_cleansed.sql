-- uses: preferred_records
SELECT master_user_id, arg_min(name, preference) AS name, arg_min(email, preference) AS email,
    arg_min(phone_number, preference) AS phone_number, arg_min(loyalty_id, preference) AS loyalty_id,
    arg_min(address, preference) AS address, min(created_date) AS created_date,
    count(DISTINCT user_id) AS account_count, count(*) FILTER (record_type = 'marketplace') AS marketplace_records
FROM preferred_records
GROUP BY master_user_id
