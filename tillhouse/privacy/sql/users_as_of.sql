-- uses: gold_dim_users
SELECT master_user_id, name, email, phone_number, loyalty_id, address, effective_date,
    count(*) FILTER (effective_date > moment) OVER (PARTITION BY master_user_id) AS later_versions
FROM (SELECT *, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS moment FROM gold_dim_users)
QUALIFY effective_date <= moment AND moment < coalesce(end_date, 'infinity')
