-- uses: scores_with_verdicts
SELECT level::INT AS threshold,
    count(*) FILTER (rounded >= level AND is_fraud) AS true_positives,
    count(*) FILTER (rounded >= level AND NOT is_fraud) AS false_positives,
    count(*) FILTER (rounded < level AND is_fraud) AS false_negatives,
    count(*) FILTER (rounded < level AND NOT is_fraud) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM range(1, 11) levels(level) LEFT JOIN scores_with_verdicts ON true
GROUP BY level
