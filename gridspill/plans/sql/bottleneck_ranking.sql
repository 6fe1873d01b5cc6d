-- uses: local_curtailment
WITH regional AS (
    SELECT grid, region, sum(transmission_mwh) AS transmission_mwh, count(*) FILTER (congested) AS congested_hours,
           count(DISTINCT clock::DATE) FILTER (congested) AS congested_days
    FROM (
        SELECT *, total_curtailed_mwh > 0 AND transmission_mwh > total_curtailed_mwh / 2 AS congested
        FROM local_curtailment JOIN grid_regions USING (region))
    GROUP BY grid, region
)
SELECT *, transmission_mwh / nullif(sum(transmission_mwh) OVER (PARTITION BY grid), 0) AS grid_share,
       row_number() OVER (PARTITION BY grid ORDER BY round(transmission_mwh, 6) DESC, region)::INTEGER AS grid_rank
FROM regional
