-- uses: orders_with_master@early, identity_graph_upsert
SELECT previous_master_user_id AS retired_master_id, master_user_id AS surviving_master_id,
    count(*) AS identifiers_moved,
    (SELECT count(*) FROM orders_with_master_early o WHERE o.master_user_id = previous_master_user_id) AS orders_moved
FROM identity_graph_upsert
WHERE outcome = 'moved'
GROUP BY previous_master_user_id, master_user_id
