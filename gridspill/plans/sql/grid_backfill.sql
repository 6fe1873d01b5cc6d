-- uses: timed_reports
WITH fuel AS (
    SELECT region, date_trunc('hour', timezone('UTC', interval_start)) AS timestamp
    FROM fuel_mix
    WHERE report_date BETWEEN DATE '2026-02-26' AND DATE '2026-03-28' AND interval_start IS NOT NULL
), demand AS (
    SELECT region, date_trunc('hour', timezone('UTC', interval_start)) AS timestamp,
           avg(if(isnan(load_mw), NULL, load_mw)) AS mwh
    FROM load_readings
    WHERE report_date BETWEEN DATE '2026-02-26' AND DATE '2026-03-28' AND interval_start IS NOT NULL
    GROUP BY 1, 2
), spans AS (
    SELECT region, greatest(f.opens, d.opens) AS opens, least(f.closes, d.closes) AS closes
    FROM (SELECT region, min(timestamp) AS opens, max(timestamp) AS closes FROM fuel GROUP BY region) f
    JOIN (SELECT region, min(timestamp) AS opens, max(timestamp) AS closes FROM demand GROUP BY region) d USING (region)
)
SELECT 'curtailment' AS table_name, region, count(DISTINCT timestamp) AS row_count, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, coalesce(sum(mwh), 0) AS energy_mwh
FROM timed_reports
WHERE report_date BETWEEN DATE '2026-02-26' AND DATE '2026-03-28'
GROUP BY region
UNION ALL
SELECT 'generation_load', region, date_diff('hour', opens, closes) + 1, opens, closes,
       coalesce(sum(mwh) FILTER (timestamp BETWEEN opens AND closes), 0)
FROM spans JOIN demand USING (region)
WHERE opens <= closes
GROUP BY region, opens, closes
