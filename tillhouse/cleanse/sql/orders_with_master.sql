-- uses: orders_conformed, mastered_records
SELECT order_id, master_user_id, store_id, order_timestamp, total_amount, source_channel, shipping_address
FROM orders_conformed
LEFT JOIN (SELECT DISTINCT record_type, record_id, master_user_id FROM mastered_records)
    ON record_type = if(doc_id IS NULL, 'account', 'marketplace') AND record_id = coalesce(doc_id, user_id::VARCHAR)
