-- uses: curtailment_ingest
WITH hours AS (
    SELECT grid, region, timestamp, total_curtailed_mwh AS mwh, transmission_mwh > total_curtailed_mwh / 2 AS congested
    FROM curtailment_ingest JOIN grid_regions USING (region)
)
SELECT grid, a.region AS region_a, b.region AS region_b, count(*) AS shared_hours,
       count(*) FILTER (a.mwh > 0 AND b.mwh > 0) AS both_curtailed_hours,
       count(*) FILTER (a.mwh > 0 AND b.mwh > 0 AND a.congested <> b.congested) AS opposite_cause_hours,
       CASE WHEN min(a.mwh) < max(a.mwh) AND min(b.mwh) < max(b.mwh) THEN corr(a.mwh, b.mwh) END AS correlation
FROM hours a JOIN hours b USING (grid, timestamp)
WHERE a.region < b.region
GROUP BY 1, 2, 3
