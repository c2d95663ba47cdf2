-- uses: orders_latest@early, orders_latest
SELECT order_id, s.user_id, s.source, s.created_at, s.total_amount, s.extracted_at,
    if(s.extracted_at = l.extracted_at, 'untouched', 'ignored') AS outcome
FROM orders_latest_early s JOIN orders_latest l USING (order_id)
UNION ALL
SELECT order_id, user_id, source, created_at, total_amount, extracted_at, 'inserted'
FROM orders_latest ANTI JOIN orders_latest_early USING (order_id)
