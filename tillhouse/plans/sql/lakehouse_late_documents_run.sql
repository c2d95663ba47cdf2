-- uses: order_totals@earliest, order_totals@early, order_totals
WITH documents AS (
    SELECT doc_id, order_time, 1 + (inserted_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')::INT
        + (inserted_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00')::INT AS first_run
    FROM marketplace_orders
), marked AS (
    SELECT *, max(order_time) OVER (ORDER BY first_run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM documents
)
SELECT runs.*, mark IS NOT NULL AND coalesce(order_time <= mark, true) AS is_late
FROM (
    SELECT 1 AS run_no, * FROM order_totals_earliest
    UNION ALL SELECT 2, * FROM order_totals_early
    UNION ALL SELECT 3, * FROM order_totals
) runs
LEFT JOIN marked USING (doc_id)
