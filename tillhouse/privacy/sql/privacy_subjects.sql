-- uses: account_masters
SELECT request_id, requested_at, master_user_id,
    lower(nullif(trim(regexp_replace(request_type, '[ \t\r\n]+', ' ', 'g'), ' '), '')) AS kind
FROM privacy_requests LEFT JOIN account_masters ON account = user_id::VARCHAR
