-- open: ingestion_timestamp
SELECT *, unnest([1, 2]) AS run_id FROM order_extracts
