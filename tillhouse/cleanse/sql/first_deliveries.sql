-- uses: parsed_deliveries
SELECT *, lower(nullif(trim(regexp_replace(event_type, '[ \t\r\n]+', ' ', 'g'), ' '), '')) AS label
FROM parsed_deliveries
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp, kafka_partition, kafka_offset) = 1
