SELECT DISTINCT run_no, order_extracts.*
FROM order_extracts JOIN (
    VALUES (1, TIMESTAMPTZ '2025-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-02-01 00:00:00+00'),
    (3, TIMESTAMPTZ 'infinity')
) runs(run_no, cutoff) ON extracted_at < cutoff
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY run_no, order_id)
