WITH feeds (table_name, happened, arrived) AS (
    SELECT 'order_extracts', last_updated_at, extracted_at FROM order_extracts
    UNION ALL SELECT 'marketplace_orders', order_time, inserted_at FROM marketplace_orders
    UNION ALL SELECT 'bronze_events', event_timestamp, ingestion_timestamp FROM bronze_events
    UNION ALL SELECT 'inventory_snapshots', snapshot_time, received_at FROM inventory_snapshots
)
SELECT table_name, arrived::DATE AS arrival_date, count(*) AS row_count, count(*) - count(happened) AS timeless_rows,
    count(*) FILTER (happened > arrived) AS future_rows,
    count(*) FILTER (arrived > happened + INTERVAL 2 HOURS) AS late_rows,
    max(epoch_us(arrived) - epoch_us(happened)) / 3600e6 AS longest_delay_hours
FROM feeds
GROUP BY ALL
