-- uses: generation_load_capacity
SELECT region, month, count(*) AS hours, max(output) AS peak_output_mwh,
       max(max(output)) OVER (PARTITION BY region ORDER BY month) AS peak_so_far_mwh,
       max(capacity_mwh) AS capacity_mwh, max(output) / nullif(max(capacity_mwh), 0) AS peak_ratio,
       count(*) FILTER (output - capacity_mwh > 0.000001) AS hours_over_capacity
FROM (
    SELECT *, solar_mwh + wind_mwh AS output,
           date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', timestamp)))::DATE AS month
    FROM generation_load_capacity)
WHERE output IS NOT NULL
GROUP BY region, month
