-- uses: risk_order_scores, risk_event_velocity
WITH dated AS (SELECT *, (max(order_timestamp) OVER ())::DATE AS run_date FROM risk_order_scores)
SELECT run_date, s.master_user_id, count(*) AS order_count,
    count(*) FILTER (s.order_timestamp::DATE = run_date) AS order_frequency_last_24h,
    any_value(avg_order_value_user) AS avg_order_value_user,
    any_value(minutes_to_first_purchase) AS minutes_to_first_purchase,
    count(*) FILTER (is_new_shipping_address) AS new_address_orders, max(event_velocity) AS max_event_velocity,
    (SELECT count(DISTINCT ip) FROM gold_fact_events e
        WHERE e.master_user_id = s.master_user_id AND event_timestamp::DATE BETWEEN run_date - 6 AND run_date
    ) AS distinct_ips_last_7d,
    count(*) FILTER (flagged) AS flagged_orders, max(risk_score) AS risk_score
FROM dated s JOIN risk_order_features USING (order_id) JOIN risk_event_velocity USING (order_id)
GROUP BY run_date, s.master_user_id
