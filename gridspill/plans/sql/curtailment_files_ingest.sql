-- uses: chosen_report_lines
SELECT region, timestamp,
       coalesce(sum(mwh), 0) AS total_curtailed_mwh,
       coalesce(sum(mwh) FILTER (reason = 'local'), 0) AS transmission_mwh,
       coalesce(sum(mwh) FILTER (reason = 'system'), 0) AS oversupply_mwh
FROM (SELECT *, numbers['Curtailment MWH'] AS mwh FROM chosen_report_lines)
WHERE feed = 'curtailment' AND timestamp IS NOT NULL
GROUP BY region, timestamp
