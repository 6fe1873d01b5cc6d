-- uses: curtailment_ingest
SELECT coalesce(grid, 'UNASSIGNED') AS grid, timestamp, count(*) AS reporting_regions,
       sum(total_curtailed_mwh) AS total_curtailed_mwh, sum(transmission_mwh) AS transmission_mwh,
       sum(oversupply_mwh) AS oversupply_mwh
FROM curtailment_ingest LEFT JOIN grid_regions USING (region)
GROUP BY 1, 2
