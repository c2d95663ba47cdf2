-- uses: account_spellings
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, levenshtein(a.name, b.name)::INT AS name_distance,
    levenshtein(a.address, b.address)::INT AS address_distance
FROM account_spellings a JOIN account_spellings b ON a.user_id < b.user_id
WHERE name_distance <= 2 AND address_distance <= 3
