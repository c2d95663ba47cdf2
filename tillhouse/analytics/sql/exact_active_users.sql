-- What the sketches estimate.
WITH visits AS (
    SELECT DISTINCT event_timestamp::DATE AS visited, user_id FROM bronze_events
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (visited = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (visited >= event_date - 6) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT visited AS event_date FROM visits) JOIN visits ON visited BETWEEN event_date - 29 AND event_date
GROUP BY event_date
