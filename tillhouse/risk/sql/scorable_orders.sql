-- uses: orders_with_master
SELECT * FROM orders_with_master WHERE master_user_id IS NOT NULL AND order_timestamp IS NOT NULL
