-- uses: labelled_orders, latest_accounts
SELECT order_id, user_id, sha256(email) AS master_user_id_candidate
FROM labelled_orders LEFT JOIN latest_accounts USING (user_id)
WHERE label = 'web'
