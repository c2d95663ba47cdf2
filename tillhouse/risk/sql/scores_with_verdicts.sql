-- uses: risk_order_scores
SELECT s.*, round(risk_score, 6) AS rounded, is_fraud
FROM risk_order_scores s LEFT JOIN order_reviews r ON r.order_id::VARCHAR = s.order_id
