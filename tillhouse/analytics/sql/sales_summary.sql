-- uses: categorised_lines
SELECT order_month, source_channel, category, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM categorised_lines
GROUP BY CUBE (order_month, source_channel, category)
HAVING count(*) > 0
