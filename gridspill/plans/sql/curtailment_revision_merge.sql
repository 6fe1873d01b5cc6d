WITH in_force AS (
    SELECT * FROM curtailment_reports ANTI JOIN curtailment_revisions USING (region, report_date)
    UNION ALL
    SELECT * FROM curtailment_revisions QUALIFY landed_at = max(landed_at) OVER (PARTITION BY region, report_date)
)
SELECT region, timezone('UTC', interval_start) AS timestamp,
       coalesce(sum(mwh), 0) AS total_curtailed_mwh,
       coalesce(sum(mwh) FILTER (reason = 'local'), 0) AS transmission_mwh,
       coalesce(sum(mwh) FILTER (reason = 'system'), 0) AS oversupply_mwh
FROM (
    SELECT *, lower(curtailment_reason) AS reason, if(isnan(curtailment_mwh), NULL, curtailment_mwh) AS mwh
    FROM in_force)
WHERE interval_start IS NOT NULL
GROUP BY region, interval_start
