-- uses: curtailment_ingest
WITH installed AS (
    SELECT region, sum(nameplate_mw) AS mw,
           sum(latitude * nameplate_mw) FILTER (placed) / sum(nameplate_mw) FILTER (placed) AS latitude,
           sum(longitude * nameplate_mw) FILTER (placed) / sum(nameplate_mw) FILTER (placed) AS longitude
    FROM (SELECT *, NOT isnan(latitude + longitude) AS placed, DATE '2026-03-28' AS day FROM plants)
    WHERE nameplate_mw > 0 AND NOT isnan(nameplate_mw)
      AND operating_date <= day AND (retirement_date IS NULL OR retirement_date > day)
    GROUP BY region
), wasted AS (
    SELECT region, sum(total_curtailed_mwh) AS mwh, sum(transmission_mwh) AS congested
    FROM curtailment_ingest
    GROUP BY region
)
SELECT region, grid, latitude, longitude, coalesce(mw, 0) AS capacity_mw, coalesce(mwh, 0) AS curtailed_mwh,
       coalesce(mwh, 0) / mw AS mwh_per_mw,
       CASE WHEN mwh > 0 THEN CASE WHEN congested > mwh / 2 THEN 'transmission' ELSE 'oversupply' END END AS type
FROM grid_regions LEFT JOIN installed USING (region) LEFT JOIN wasted USING (region)
