-- uses: risk_order_features
SELECT order_id, master_user_id, order_timestamp, order_frequency_last_24h::DOUBLE AS frequency_term,
    coalesce(total_amount / nullif(avg_order_value_user, 0), 0) AS amount_term,
    CASE WHEN minutes_to_first_purchase < 1 THEN 1 ELSE coalesce(1 / minutes_to_first_purchase, 0) END
        AS account_age_term,
    is_new_shipping_address::DOUBLE AS address_term,
    frequency_term + amount_term + account_age_term + address_term AS risk_score, round(risk_score, 6) >= 6 AS flagged
FROM risk_order_features
