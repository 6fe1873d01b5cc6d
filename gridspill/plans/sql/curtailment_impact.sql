-- uses: local_curtailment
WITH months AS (
    SELECT grid, date_trunc('month', clock)::DATE AS month, sum(total_curtailed_mwh) AS mwh
    FROM local_curtailment JOIN grid_regions USING (region)
    GROUP BY 1, 2
)
SELECT m.grid, m.month, m.mwh AS curtailed_mwh,
       sum(m.mwh) OVER (PARTITION BY m.grid ORDER BY m.month) AS cumulative_mwh, m.mwh / p.mwh - 1 AS growth,
       m.mwh / 0.03 AS homes_powered, m.mwh / 0.06 AS evs_charged, m.mwh * 0.4 AS co2_avoided_tons
FROM months m LEFT JOIN months p ON p.grid = m.grid AND p.month = m.month - INTERVAL 1 MONTH AND p.mwh > 0
