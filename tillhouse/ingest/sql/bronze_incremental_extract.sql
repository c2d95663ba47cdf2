-- uses: orders_at_each_run
SELECT * FROM (
    SELECT run_no, order_id, user_id, source, created_at, total_amount, last_updated_at,
        (SELECT max(last_updated_at) FROM orders_at_each_run earlier WHERE earlier.run_no < seen.run_no) AS mark_used
    FROM orders_at_each_run seen
)
WHERE mark_used IS NULL OR last_updated_at > mark_used
