WITH days AS (
    SELECT region, unnest(generate_series(DATE '2025-10-15', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT region FROM plants)
)
SELECT d.region, day, count(plant_id) AS running_plants,
       coalesce(sum(if(isnan(nameplate_mw), NULL, nameplate_mw)), 0) AS capacity_mw,
       coalesce(sum(if(isnan(nameplate_mw), NULL, nameplate_mw)) FILTER (lower(fuel_type) = 'solar'), 0) AS solar_mw,
       coalesce(sum(if(isnan(nameplate_mw), NULL, nameplate_mw)) FILTER (lower(fuel_type) = 'wind'), 0) AS wind_mw
FROM days d
LEFT JOIN plants p
    ON p.region = d.region AND operating_date <= day AND (retirement_date IS NULL OR retirement_date > day)
GROUP BY d.region, day
