-- uses: events_cleansed
-- What the sketches estimate.
WITH sightings AS (
    SELECT user_id, event_timestamp::DATE AS seen, ip FROM events_cleansed
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND ip IS NOT NULL
)
SELECT user_id, event_date, event_count, count(DISTINCT ip) AS ips_last_7d
FROM (SELECT user_id, seen AS event_date, count(*) AS event_count FROM sightings GROUP BY ALL)
JOIN sightings USING (user_id)
WHERE seen BETWEEN event_date - 6 AND event_date
GROUP BY ALL
