-- uses: orders_with_master, gold_fact_events
WITH viewed AS (
    SELECT master_user_id, min(event_timestamp) AS viewed_at FROM gold_fact_events
    WHERE event_type = 'view' AND master_user_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
), carted AS (
    SELECT *, (SELECT min(event_timestamp) FROM gold_fact_events
        WHERE master_user_id = v.master_user_id AND event_type = 'add_to_cart'
            AND event_timestamp BETWEEN viewed_at AND viewed_at + INTERVAL 168 HOUR) AS carted_at
    FROM viewed v
)
SELECT c.*, order_timestamp AS ordered_at, order_id, source_channel,
    1 + (carted_at IS NOT NULL)::INT + (order_id IS NOT NULL)::INT AS steps_reached
FROM carted c LEFT JOIN orders_with_master o
    ON o.master_user_id = c.master_user_id AND order_timestamp BETWEEN carted_at AND viewed_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY c.master_user_id ORDER BY order_timestamp, order_id) = 1
