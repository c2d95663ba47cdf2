-- uses: gold_dim_products, accented_letters
WITH listings AS (
    SELECT lower(nullif(trim(regexp_replace(product_name, '[ \t\r\n]+', ' ', 'g'), ' '), '')) AS listing_name,
        count(*) AS document_count
    FROM marketplace_orders WHERE listing_name IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT listing_name, product_id,
        levenshtein(translate(listing_name, wide, narrow), translate(lower(product_name), wide, narrow)) AS distance
    FROM listings, gold_dim_products, accented_letters
), nearest AS (
    SELECT listing_name, distance, min(product_id) AS product_id, count(*) AS tied
    FROM distances WHERE distance <= 2 GROUP BY listing_name, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY listing_name)
)
SELECT listing_name, document_count, product_id, distance::INT AS edit_distance, coalesce(tied, 0) AS tied_products,
    CASE WHEN distance = 0 THEN 'exact' WHEN distance > 0 THEN 'fuzzy' ELSE 'none' END AS match_kind
FROM listings LEFT JOIN nearest USING (listing_name)
