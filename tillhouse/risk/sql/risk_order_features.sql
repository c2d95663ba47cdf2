-- uses: scorable_orders, silver_users_cleansed
SELECT o.order_id, master_user_id, o.order_timestamp, o.total_amount,
    count(*) FILTER (x.order_timestamp BETWEEN o.order_timestamp - INTERVAL 24 HOUR AND o.order_timestamp)
        AS order_frequency_last_24h,
    avg(x.total_amount) AS avg_order_value_user,
    (epoch_us(min(x.order_timestamp)) - epoch_us(min(created_date))) / 60e6 AS minutes_to_first_purchase,
    count(o.shipping_address) FILTER (x.order_timestamp < o.order_timestamp) > 0 AND count(*) FILTER (
        x.order_timestamp < o.order_timestamp AND lower(x.shipping_address) = lower(o.shipping_address)
    ) = 0 AS is_new_shipping_address
FROM scorable_orders o JOIN scorable_orders x USING (master_user_id) JOIN silver_users_cleansed USING (master_user_id)
GROUP BY ALL
