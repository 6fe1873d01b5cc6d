-- uses: timed_reports local_curtailment
WITH unattributed AS (
    SELECT region, timestamp, sum(mwh) AS mwh
    FROM timed_reports
    WHERE reason IS NULL OR reason NOT IN ('local', 'system')
    GROUP BY region, timestamp
)
SELECT region, date_trunc('month', clock)::DATE AS month, count(*) AS hours,
       count(*) FILTER (transmission_mwh <> 0) AS transmission_hours,
       count(*) FILTER (oversupply_mwh <> 0) AS oversupply_hours,
       sum(total_curtailed_mwh) AS total_curtailed_mwh, coalesce(sum(mwh), 0) AS unattributed_mwh,
       unattributed_mwh / nullif(sum(total_curtailed_mwh), 0) AS unattributed_share,
       transmission_hours > 0 OR oversupply_hours > 0 AS populated
FROM local_curtailment LEFT JOIN unattributed USING (region, timestamp)
GROUP BY 1, 2
