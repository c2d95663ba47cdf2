-- open: store_key
SELECT store_id, store_name, city
FROM (
    SELECT store_id, updated_at,
        nullif(trim(regexp_replace(store_name, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS store_name,
        nullif(trim(regexp_replace(city, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS city
    FROM store_directory
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY store_id ORDER BY updated_at DESC NULLS LAST, store_name DESC NULLS LAST, city DESC NULLS LAST
)
