-- uses: silver_identity_resolution
SELECT * FROM customer_records_cleanse
LEFT JOIN (
    SELECT DISTINCT record_type, record_id, master_user_id
    FROM record_identifiers JOIN silver_identity_resolution USING (identifier_type, identifier_value)
) USING (record_type, record_id)
