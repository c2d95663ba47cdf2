-- uses: scores_with_verdicts
SELECT order_timestamp::DATE AS order_date,
    (row_number() OVER (PARTITION BY order_date ORDER BY rounded DESC, order_id))::INT AS rank_no,
    order_id, master_user_id, risk_score
FROM scores_with_verdicts
WHERE is_fraud IS NULL
QUALIFY rank_no <= 20
