-- The hourly feeds as they stood before the batch began.
user_extracts AS (SELECT * FROM main.user_extracts WHERE extracted_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
order_extracts AS (SELECT * FROM main.order_extracts WHERE extracted_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
marketplace_orders AS (SELECT * FROM main.marketplace_orders WHERE inserted_at < TIMESTAMPTZ '2025-02-01 00:00:00+00')
