-- uses: privacy_subjects
SELECT DISTINCT master_user_id FROM privacy_subjects WHERE kind = 'erasure' AND master_user_id IS NOT NULL
