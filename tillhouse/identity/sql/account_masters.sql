-- uses: silver_identity_resolution
SELECT identifier_value AS account, master_user_id FROM silver_identity_resolution WHERE identifier_type = 'user_id'
