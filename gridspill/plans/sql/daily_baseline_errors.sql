-- uses: lag_features local_curtailment
SELECT region, clock::DATE AS day, count(*) AS scored_hours, sum(l.total_curtailed_mwh) AS actual_mwh,
       sum(curtailed_lag_24h) AS baseline_mwh, avg(abs(l.total_curtailed_mwh - curtailed_lag_24h)) AS baseline_mae
FROM lag_features l JOIN local_curtailment USING (region, timestamp)
WHERE curtailed_lag_24h IS NOT NULL
GROUP BY 1, 2
