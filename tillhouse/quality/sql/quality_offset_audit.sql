WITH messages AS (
    SELECT kafka_partition, kafka_offset, count(*) AS copies,
        bool_or(ingestion_timestamp > event_timestamp + INTERVAL 10 MINUTE) AS late,
        kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1 AS gap
    FROM bronze_events GROUP BY kafka_partition, kafka_offset
)
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, count(*) AS message_count,
    sum(copies - 1)::BIGINT AS repeated_rows, coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS largest_gap,
    count(*) FILTER (late) AS late_messages
FROM messages
GROUP BY kafka_partition
