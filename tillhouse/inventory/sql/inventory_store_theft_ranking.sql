-- uses: inventory_shrinkage_anomalies, gold_dim_stores
SELECT store_id, store_name, city, product_count, anomaly_count, total_loss, units_sold,
    anomaly_count / product_count AS anomaly_share,
    (row_number() OVER (ORDER BY anomaly_share DESC, total_loss DESC, store_id))::INT AS rank_no
FROM (
    SELECT store_id, count(*) AS product_count, count(*) FILTER (is_anomaly) AS anomaly_count,
        sum(total_loss)::BIGINT AS total_loss
    FROM inventory_shrinkage_anomalies GROUP BY ALL
)
JOIN (SELECT store_id, sum(units_sold)::BIGINT AS units_sold FROM inventory_shrinkage GROUP BY ALL) USING (store_id)
LEFT JOIN gold_dim_stores USING (store_id)
