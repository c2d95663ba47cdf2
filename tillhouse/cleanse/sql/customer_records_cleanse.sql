WITH raw AS (
    SELECT DISTINCT 'account' AS record_type, user_id::VARCHAR AS record_id, extracted_at AS received_at,
        last_updated_at AS changed, user_id, name, email, phone_number, loyalty_id, address, created_date
    FROM user_extracts
    UNION ALL
    SELECT 'marketplace', doc_id, inserted_at, order_time, NULL, buyer_name, user_email, buyer_phone, NULL,
        shipping_address, NULL
    FROM marketplace_orders
), tidied AS (
    SELECT *, lower(nullif(trim(regexp_replace(email, '[ \t\r\n]+', ' ', 'g'), ' '), '')) AS mail,
        regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^0', '62') AS digits
    FROM raw
)
SELECT record_type, record_id, received_at, coalesce(changed, received_at) AS changed_at, user_id,
    nullif(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name,
    CASE WHEN mail LIKE '_%@%_' AND mail NOT LIKE '%@%@%' AND mail NOT LIKE '% %' THEN mail END AS email,
    CASE WHEN length(digits) BETWEEN 10 AND 15 THEN '+' || digits END AS phone_number,
    upper(nullif(trim(regexp_replace(loyalty_id, '[ \t\r\n]+', ' ', 'g'), ' '), '')) AS loyalty_id,
    nullif(trim(regexp_replace(address, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS address,
    created_date
FROM tidied
