-- uses: erased_masters, mastered_records
WITH accounts AS (
    SELECT account FROM account_masters JOIN erased_masters USING (master_user_id)
), documents AS (
    SELECT record_id FROM mastered_records JOIN erased_masters USING (master_user_id) WHERE record_type = 'marketplace'
), contacts AS (
    SELECT 'user_extracts' AS table_name, user_id::VARCHAR AS record_id, user_id::VARCHAR IN (FROM accounts) AS erased,
        name, email, phone_number, address
    FROM user_extracts
    UNION ALL
    SELECT 'marketplace_orders', doc_id, doc_id IN (FROM documents), buyer_name, user_email, buyer_phone,
        shipping_address
    FROM marketplace_orders
), shipments AS (
    SELECT *, order_id IN (SELECT order_id FROM order_extracts JOIN accounts ON account = user_id::VARCHAR) AS erased
    FROM order_extracts
)
SELECT table_name, record_id, erased, if(erased, 'REDACTED', name) AS name, if(erased, 'REDACTED', email) AS email,
    if(erased, 'REDACTED', phone_number) AS phone_number, if(erased, 'REDACTED', address) AS address, NULL AS metadata
FROM contacts
UNION ALL
SELECT 'order_extracts', order_id::VARCHAR, erased, NULL, NULL, NULL, if(erased, 'REDACTED', shipping_address), NULL
FROM shipments
UNION ALL
SELECT 'bronze_events', event_id, account IS NOT NULL, NULL, NULL, NULL, NULL, if(account IS NULL, metadata, NULL)
FROM bronze_events LEFT JOIN accounts ON account = user_id
