-- uses: local_curtailment
SELECT region, clock::DATE AS day, timestamp AS peak_timestamp, hour(clock)::INTEGER AS peak_hour,
       max(total_curtailed_mwh) OVER days AS peak_mwh, sum(total_curtailed_mwh) OVER days AS day_mwh,
       CASE WHEN transmission_mwh > total_curtailed_mwh / 2 THEN 'transmission' ELSE 'oversupply' END AS type
FROM local_curtailment
WINDOW days AS (PARTITION BY region, clock::DATE)
QUALIFY row_number() OVER (days ORDER BY round(total_curtailed_mwh, 6) DESC, timestamp) = 1 AND peak_mwh > 0
