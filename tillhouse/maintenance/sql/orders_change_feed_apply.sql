-- uses: orders_latest
WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM topic_messages WHERE topic = 'order_changes'
), changes AS (
    SELECT *, body ->> 'op' AS op, body -> 'lsn' AS lsn,
        body -> if(op = 'd', '$.before.order_id', '$.after.order_id') AS id
    FROM messages
), deciding AS (
    SELECT TRY_CAST(id AS BIGINT) AS order_id, TRY_CAST(lsn AS BIGINT) AS last_lsn, op, body
    FROM changes
    WHERE op IN ('c', 'r', 'u', 'd') AND json_type(lsn) LIKE '%INT' AND json_type(id) LIKE '%INT'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_lsn DESC, kafka_partition DESC,
        kafka_offset DESC) = 1
)
SELECT order_id, user_id, source, created_at, total_amount, NULL AS last_lsn
FROM orders_latest ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, TRY_CAST(body ->> '$.after.user_id' AS BIGINT), body ->> '$.after.source',
    TRY_CAST(body ->> '$.after.created_at' AS TIMESTAMPTZ), TRY_CAST(body ->> '$.after.total_amount' AS DECIMAL(18, 2)),
    last_lsn
FROM deciding WHERE op <> 'd'
