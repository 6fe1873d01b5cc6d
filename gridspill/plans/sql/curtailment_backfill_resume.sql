-- uses: timed_reports
SELECT region, date_trunc('month', report_date)::DATE AS month, count(DISTINCT timestamp) AS row_count,
       coalesce(sum(mwh), 0) AS total_curtailed_mwh,
       coalesce(sum(mwh) FILTER (reason = 'local'), 0) AS transmission_mwh,
       coalesce(sum(mwh) FILTER (reason = 'system'), 0) AS oversupply_mwh
FROM timed_reports
GROUP BY 1, 2
