-- uses: silver_identity_resolution@early, customer_records_cleanse
SELECT record_id AS doc_id,
    coalesce(e.master_user_id, p.master_user_id, sha256('email:' || email), sha256('phone:' || phone_number))
        AS master_user_id,
    CASE WHEN e.master_user_id IS NOT NULL THEN 'email' WHEN p.master_user_id IS NOT NULL THEN 'phone'
        WHEN coalesce(email, phone_number) IS NOT NULL THEN 'new' ELSE 'none' END AS matched_by,
    (email IS DISTINCT FROM e.identifier_value)::INT + (phone_number IS DISTINCT FROM p.identifier_value)::INT
        AS new_identifiers,
    coalesce(e.master_user_id <> p.master_user_id, false) AS has_conflict
FROM customer_records_cleanse
LEFT JOIN silver_identity_resolution_early e ON e.identifier_type = 'email' AND e.identifier_value = email
LEFT JOIN silver_identity_resolution_early p ON p.identifier_type = 'phone' AND p.identifier_value = phone_number
WHERE record_type = 'marketplace' AND received_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
