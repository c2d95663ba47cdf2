-- uses: orders_latest
SELECT store_id, product_id, created_at, quantity FROM order_items JOIN orders_latest USING (order_id)
