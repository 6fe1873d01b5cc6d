-- uses: curtailment_ingest coming_hours
SELECT region, c.timestamp,
       coalesce(
           arg_max(total_curtailed_mwh, h.timestamp) FILTER (h.timestamp::TIME = c.timestamp::TIME),
           avg(total_curtailed_mwh)) AS baseline_mwh
FROM coming_hours c JOIN curtailment_ingest h USING (region)
WHERE h.timestamp < TIMESTAMP '2026-03-29'
GROUP BY region, c.timestamp
