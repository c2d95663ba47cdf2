-- uses: mastered_records, account_masters, account_spellings
WITH strangers AS (
    SELECT record_id AS doc_id, translate(lower(name), wide, narrow) AS name,
        translate(lower(address), wide, narrow) AS address
    FROM mastered_records ANTI JOIN account_masters USING (master_user_id), accented_letters
), candidates AS (
    SELECT doc_id, user_id, levenshtein(s.name, a.name) + levenshtein(s.address, a.address) AS distance,
        count(*) OVER (PARTITION BY doc_id) AS found
    FROM strangers s, account_spellings a
    WHERE levenshtein(s.name, a.name) <= 2 AND levenshtein(s.address, a.address) <= 3
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY distance, user_id) = 1
)
SELECT doc_id, coalesce(found, 0) AS candidate_count, user_id, master_user_id, distance::INT AS total_distance
FROM strangers LEFT JOIN candidates USING (doc_id) LEFT JOIN account_masters ON account = user_id::VARCHAR
