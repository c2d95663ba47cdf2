-- uses: inventory_shrinkage
SELECT *, count(*) OVER peers AS store_count, avg(total_loss) OVER peers AS mean_loss,
    stddev_samp(total_loss) OVER peers AS stddev_loss, (total_loss - mean_loss) / nullif(stddev_loss, 0) AS z_score,
    coalesce(round(z_score, 6) >= 1.5, false) AS is_anomaly
FROM (SELECT store_id, product_id, sum(loss_qty)::BIGINT AS total_loss FROM inventory_shrinkage GROUP BY ALL)
WINDOW peers AS (PARTITION BY product_id)
