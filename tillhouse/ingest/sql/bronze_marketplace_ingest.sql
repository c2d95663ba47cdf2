-- open: ingestion_timestamp
WITH marks AS (
    SELECT max(order_time) FILTER (inserted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS after_first,
        max(order_time) FILTER (inserted_at < TIMESTAMPTZ '2025-02-01 00:00:00+00') AS after_second
    FROM marketplace_orders
)
SELECT marketplace_orders.*,
    CASE WHEN inserted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
        WHEN inserted_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
            AND (after_first IS NULL OR order_time > after_first) THEN 2
        WHEN after_second IS NULL OR order_time > after_second THEN 3 ELSE 4 END AS run_no
FROM marketplace_orders, marks
