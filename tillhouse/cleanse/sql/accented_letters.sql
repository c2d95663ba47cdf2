-- DuckDB's levenshtein counts bytes. Translating these letters to capitals, which lower-cased text lacks, makes
-- it count code points.
WITH texts AS (
    SELECT concat(name, address) AS text FROM user_extracts
    UNION SELECT concat(buyer_name, shipping_address, product_name) FROM marketplace_orders
    UNION SELECT product_name FROM product_catalog
)
SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
FROM (SELECT unnest(regexp_extract_all(lower(text), '[^\x00-\x7f]')) AS letter FROM texts)
