-- uses: mastered_records
SELECT *, row_number() OVER (ORDER BY record_type, changed_at DESC, received_at DESC, record_id DESC) AS preference
FROM mastered_records
WHERE master_user_id IS NOT NULL
