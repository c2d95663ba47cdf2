-- uses: latest_accounts
-- Every pair that the approximate search may report.
WITH texts AS (
    SELECT user_id, lower(name || ' ' || address) AS text FROM latest_accounts
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, unnest([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS gram FROM texts)
)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.7
