-- uses: gold_dim_users, erased_masters
-- open: user_key
SELECT master_user_id, if(erased, 'REDACTED', name) AS name, if(erased, 'REDACTED', email) AS email,
    if(erased, 'REDACTED', phone_number) AS phone_number, loyalty_id, if(erased, 'REDACTED', address) AS address,
    is_current, effective_date, end_date, erased
FROM (SELECT *, master_user_id IN (FROM erased_masters) AS erased FROM gold_dim_users)
