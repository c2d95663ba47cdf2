-- uses: latest_accounts, accented_letters
SELECT user_id, translate(lower(name), wide, narrow) AS name, translate(lower(address), wide, narrow) AS address
FROM latest_accounts, accented_letters
