-- uses: orders_latest@early, orders_latest
SELECT order_id, l.user_id, l.source, l.created_at, l.total_amount, l.store_id, l.shipping_address,
    CASE WHEN s.order_id IS NULL THEN 'inserted'
        WHEN (l.user_id, l.source, l.created_at, l.total_amount, l.store_id, l.shipping_address) IS DISTINCT FROM
            (s.user_id, s.source, s.created_at, s.total_amount, s.store_id, s.shipping_address) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM orders_latest l LEFT JOIN orders_latest_early s USING (order_id)
