-- uses: curtailment_ingest
WITH curtailed AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY region ORDER BY timestamp)
              IS DISTINCT FROM timestamp - INTERVAL 1 HOUR AS opens
    FROM curtailment_ingest
    WHERE timestamp = date_trunc('hour', timestamp) AND total_curtailed_mwh > 0
)
SELECT region, min(timestamp) AS event_start, max(timestamp) + INTERVAL 1 HOUR AS event_end, count(*)::INTEGER AS hours,
       sum(total_curtailed_mwh) AS curtailed_mwh, sum(transmission_mwh) AS transmission_mwh,
       sum(oversupply_mwh) AS oversupply_mwh, max(total_curtailed_mwh) AS peak_mwh,
       CASE WHEN sum(transmission_mwh) > curtailed_mwh / 2 THEN 'transmission' ELSE 'oversupply' END AS type
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region ORDER BY timestamp) AS event FROM curtailed)
GROUP BY region, event
