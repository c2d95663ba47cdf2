-- uses: events_cleansed
WITH paused AS (
    SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pause
    FROM events_cleansed WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM paused
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_count, count(DISTINCT product_id) AS product_count
FROM numbered
GROUP BY user_id, visit
