WITH snapshots AS (
    SELECT DISTINCT * FROM user_extracts WHERE full_extract
), steps AS (
    SELECT extracted_at AS snapshot_time, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_time
    FROM snapshots GROUP BY extracted_at QUALIFY previous_time IS NOT NULL
), compared AS (
    SELECT snapshot_time, user_id, o.user_id IS NOT NULL AS was_there, n.user_id IS NOT NULL AS is_there,
        list_where(['address', 'email', 'loyalty_id', 'name', 'phone_number'], [
            o.address IS DISTINCT FROM n.address, o.email IS DISTINCT FROM n.email,
            o.loyalty_id IS DISTINCT FROM n.loyalty_id, o.name IS DISTINCT FROM n.name,
            o.phone_number IS DISTINCT FROM n.phone_number
        ]) AS differing
    FROM (SELECT * FROM snapshots JOIN steps ON extracted_at = previous_time) o
    FULL JOIN (SELECT * FROM snapshots JOIN steps ON extracted_at = snapshot_time) n USING (snapshot_time, user_id)
)
SELECT snapshot_time, user_id,
    CASE WHEN NOT was_there THEN 'inserted' WHEN NOT is_there THEN 'deleted'
        WHEN len(differing) > 0 THEN 'updated' ELSE 'unchanged' END AS change_kind,
    if(change_kind = 'updated', differing, []) AS changed_columns
FROM compared
