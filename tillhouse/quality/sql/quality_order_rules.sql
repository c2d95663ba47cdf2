-- uses: labelled_orders
SELECT order_id,
    [rule FOR rule IN [
        if(total_amount IS NULL, 'amount_missing', NULL),
        if(total_amount < 0, 'amount_negative', NULL),
        if(label IN ('web', 'pos', 'marketplace'), NULL, 'source_invalid'),
        if(label = 'pos' AND store_id IS NULL, 'store_missing', NULL),
        if(created_at IS NULL, 'time_missing', NULL),
        if(label = 'web' AND user_id IS NULL, 'user_missing', NULL)
    ] IF rule IS NOT NULL] AS failed_rules,
    if(len(failed_rules) = 0, 'accepted', 'quarantined') AS status
FROM labelled_orders
