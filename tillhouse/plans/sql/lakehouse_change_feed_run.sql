-- uses: captured_orders, gold_fact_orders@captured
SELECT * FROM gold_fact_orders_captured
