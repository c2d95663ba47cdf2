-- uses: identity_identifiers
WITH RECURSIVE marked AS (
    SELECT r.*, coalesce(overshared, false) AS overshared,
        dense_rank() OVER (ORDER BY type_rank, identifier_value) AS node
    FROM record_identifiers r LEFT JOIN identity_identifiers USING (identifier_type, identifier_value)
), links AS (
    SELECT DISTINCT a.node AS here, b.node AS there
    FROM marked a JOIN marked b USING (record_type, record_id, received_at)
    WHERE NOT a.overshared AND NOT b.overshared
), reach(node, origin, label) AS (
    SELECT node, node, identifier_type || ':' || identifier_value FROM marked
    UNION
    SELECT there, origin, label FROM reach JOIN links ON here = node WHERE origin < there
), accounts AS (
    SELECT user_id, max(node) AS node, count(DISTINCT node) FILTER (overshared) AS ignored_identifiers
    FROM marked WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, master_user_id, count(*) OVER (PARTITION BY master_user_id) AS account_count, ignored_identifiers
FROM accounts JOIN (SELECT node, sha256(arg_min(label, origin)) AS master_user_id FROM reach GROUP BY node) USING (node)
