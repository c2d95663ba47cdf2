WITH arrays AS (
    SELECT doc_id, variants,
        json_extract(CASE WHEN json_valid(variants) AND regexp_matches(variants, '^\s*\[') THEN variants END, '$[*]')
            AS items
    FROM marketplace_orders
), checked AS (
    SELECT *, CASE WHEN variants IS NULL OR len(items) = 0 THEN 'none'
        WHEN list_bool_and([coalesce(json_type(item), '') = 'OBJECT' FOR item IN items]) THEN 'ok'
            ELSE 'bad' END AS status
    FROM arrays
), elements AS (
    SELECT doc_id, generate_subscripts(items, 1) AS variant_no, unnest(items) AS item FROM checked WHERE status = 'ok'
), options AS (
    SELECT doc_id, variant_no, unnest(json_keys(item, '$.options')) AS option_name,
        unnest(json_extract_string(item, '$.options.*')) AS option_value
    FROM elements WHERE json_type(item, '$.options') = 'OBJECT'
)
SELECT doc_id, status, variant_no::INT AS variant_no,
    CASE json_type(item, 'sku') WHEN 'VARCHAR' THEN item ->> 'sku' END AS sku,
    CASE WHEN json_type(item, 'extra_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(item ->> 'extra_price' AS DECIMAL(18, 2)) END AS extra_price,
    option_name, option_value
FROM checked LEFT JOIN elements USING (doc_id) LEFT JOIN options USING (doc_id, variant_no)
