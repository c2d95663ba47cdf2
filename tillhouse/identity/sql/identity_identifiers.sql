-- uses: record_identifiers
SELECT identifier_type, identifier_value,
    min(if(record_type = 'account', type_rank, 4)) AS trust_rank,
    count(DISTINCT user_id) AS account_count, count(*) FILTER (record_type = 'marketplace') AS marketplace_records,
    min(received_at) AS first_seen_timestamp, max(received_at) AS last_seen_timestamp, account_count > 5 AS overshared
FROM record_identifiers
WHERE identifier_type <> 'user_id'
GROUP BY identifier_type, identifier_value
