SELECT *, count(*) OVER per_order AS extract_count, min(extracted_at) OVER per_order AS first_extracted_at
FROM (SELECT DISTINCT * FROM order_extracts)
WINDOW per_order AS (PARTITION BY order_id)
QUALIFY extracted_at = max(extracted_at) OVER per_order
