-- uses: orders_latest
SELECT *, lower(nullif(trim(regexp_replace(source, '[ \t\r\n]+', ' ', 'g'), ' '), '')) AS label FROM orders_latest
