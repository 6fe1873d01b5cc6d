-- uses: training_frame
SELECT CASE WHEN grouping(region) = 1 THEN 'all' ELSE 'region' END AS scope, coalesce(region, 'ALL') AS region,
       count(*) AS test_rows, avg(abs(target_curtailed_mwh - curtailed_lag_24h)) AS baseline_mae
FROM training_frame
WHERE timestamp > (SELECT max(timestamp) FROM training_frame) - INTERVAL 1440 HOUR
GROUP BY ROLLUP (training_frame.region)
