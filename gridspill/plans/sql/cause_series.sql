-- uses: local_curtailment
SELECT region, grain, date_trunc(grain, clock)::DATE AS period_start, count(*) AS hours,
       sum(total_curtailed_mwh) AS total_curtailed_mwh, sum(transmission_mwh) AS transmission_mwh,
       sum(oversupply_mwh) AS oversupply_mwh,
       sum(transmission_mwh) / nullif(sum(total_curtailed_mwh), 0) AS transmission_share
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM local_curtailment)
GROUP BY 1, 2, 3
