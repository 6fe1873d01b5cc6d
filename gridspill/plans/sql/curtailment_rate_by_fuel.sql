-- uses: timed_reports fuel_mix_hourly
WITH curtailed AS (
    SELECT region, date_trunc('hour', timestamp) AS timestamp, fuel, coalesce(sum(mwh), 0) AS lost
    FROM timed_reports
    GROUP BY 1, 2, 3
), hours AS (
    SELECT region, fuel, lost, CASE fuel WHEN 'solar' THEN solar_mwh WHEN 'wind' THEN wind_mwh END AS made,
           date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', timestamp)))::DATE AS month
    FROM curtailed JOIN fuel_mix_hourly USING (region, timestamp)
)
SELECT region, month, fuel, count(*) AS hours, sum(lost) AS curtailed_mwh, sum(made) AS generated_mwh,
       CASE WHEN sum(lost) + sum(made) > 0 THEN sum(lost) / (sum(lost) + sum(made)) END AS curtailment_rate
FROM hours
WHERE made IS NOT NULL
GROUP BY region, month, fuel
