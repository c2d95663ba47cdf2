-- uses: first_deliveries
SELECT event_id, user_id, event_timestamp, ingestion_timestamp, if(label = 'view_product', 'view', label) AS event_type,
    metadata_status, product_id, quantity, ip, device
FROM first_deliveries
