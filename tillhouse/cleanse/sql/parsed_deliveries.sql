WITH checked AS (
    SELECT *, CASE WHEN json_valid(metadata) AND regexp_matches(metadata, '^\s*\{') THEN metadata END AS members
    FROM bronze_events
)
SELECT * EXCLUDE (members),
    CASE WHEN metadata IS NULL THEN 'missing' WHEN members IS NULL THEN 'bad' ELSE 'ok' END AS metadata_status,
    CASE json_type(members, 'product_id') WHEN 'VARCHAR' THEN members ->> 'product_id' END AS product_id,
    CASE WHEN json_type(members, 'quantity') LIKE '%INT' THEN TRY_CAST(members ->> 'quantity' AS INT) END AS quantity,
    CASE json_type(members, 'ip') WHEN 'VARCHAR' THEN members ->> 'ip' END AS ip,
    CASE json_type(members, 'device') WHEN 'VARCHAR' THEN members ->> 'device' END AS device
FROM checked
