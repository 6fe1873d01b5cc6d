-- uses: local_curtailment
WITH clock_hours AS (
    SELECT region, isodow(clock) >= 6 AS is_weekend, hour(clock)::INTEGER AS hour, count(*) AS observed_hours,
           avg(oversupply_mwh) AS mean_oversupply_mwh,
           count(*) FILTER (oversupply_mwh > 0) / count(*) AS oversupply_frequency
    FROM local_curtailment
    GROUP BY 1, 2, 3
)
SELECT region, is_weekend,
       row_number() OVER (PARTITION BY region, is_weekend ORDER BY round(mean_oversupply_mwh, 6) DESC, hour)::INTEGER
           AS hour_rank,
       hour, observed_hours, mean_oversupply_mwh, oversupply_frequency
FROM clock_hours
WHERE mean_oversupply_mwh > 0
QUALIFY hour_rank <= 3
