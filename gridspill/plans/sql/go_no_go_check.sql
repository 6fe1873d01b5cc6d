-- uses: aligned_hours irradiance_signal
WITH evidence AS (
    SELECT region, count(*) AS hours,
           avg(total_curtailed_mwh) FILTER (hour BETWEEN 10 AND 15) AS midday_mean_mwh,
           avg(total_curtailed_mwh) FILTER (hour NOT BETWEEN 10 AND 15) AS other_mean_mwh,
           bool_or(transmission_mwh <> 0 OR oversupply_mwh <> 0) AS populated
    FROM (SELECT *, hour(timezone('America/Los_Angeles', timezone('UTC', timestamp))) AS hour FROM aligned_hours)
    GROUP BY region
)
SELECT region, coalesce(e.hours, 0) AS hours, midday_mean_mwh, other_mean_mwh,
       coalesce(populated, false) AS split_populated, correlation AS irradiance_correlation,
       CASE WHEN midday_mean_mwh > other_mean_mwh AND populated AND correlation > 0 THEN 'go' ELSE 'no_go' END
           AS verdict
FROM grid_regions LEFT JOIN evidence e USING (region) LEFT JOIN irradiance_signal USING (region)
