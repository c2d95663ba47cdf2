SELECT date_trunc('month', extracted_at)::DATE AS event_month, count(*) AS row_count,
    count(DISTINCT user_id) AS id_count,
    count(name) AS named_rows, min(extracted_at) AS first_ts, max(extracted_at) AS last_ts
FROM user_extracts
GROUP BY ALL
