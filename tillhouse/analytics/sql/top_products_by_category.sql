-- uses: categorised_lines
SELECT order_month, category,
    (row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id))::INT AS rank_no,
    product_id, product_name, revenue, units
FROM (
    SELECT order_month, category, product_id, product_name, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM categorised_lines WHERE product_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10
