-- open: product_key
SELECT product_id, product_name, category
FROM (
    SELECT product_id, updated_at,
        nullif(trim(regexp_replace(product_name, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS product_name,
        nullif(trim(regexp_replace(category, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS category
    FROM product_catalog
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST
)
