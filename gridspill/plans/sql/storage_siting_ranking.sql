-- uses: timed_reports
WITH wasted AS (
    SELECT plant_id, sum(mwh) AS curtailed_mwh, count(DISTINCT report_date) AS curtailed_days
    FROM timed_reports
    WHERE mwh > 0
    GROUP BY plant_id
)
SELECT grid,
       row_number() OVER (PARTITION BY grid ORDER BY round(curtailed_mwh / nameplate_mw, 6) DESC, plant_id)::INTEGER
           AS site_rank,
       plant_id, region, nameplate_mw, curtailed_mwh, curtailed_days, curtailed_mwh / nameplate_mw AS mwh_per_mw
FROM wasted JOIN plants USING (plant_id) JOIN grid_regions USING (region)
WHERE nameplate_mw > 0 AND NOT isnan(nameplate_mw)
QUALIFY site_rank <= 10
