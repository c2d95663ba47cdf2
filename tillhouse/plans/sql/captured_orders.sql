-- uses: orders_change_feed_apply
SELECT c.* EXCLUDE (last_lsn), store_id, shipping_address, TIMESTAMPTZ 'epoch' AS extracted_at
FROM orders_change_feed_apply c LEFT JOIN orders_latest USING (order_id)
