-- uses: weather_history_ingest
WITH served AS (
    SELECT point_id, nameplate_mw, lower(fuel_type) AS fuel, operating_date, retirement_date
    FROM plants a JOIN weather_points b USING (region)
    WHERE nameplate_mw > 0 AND NOT isnan(nameplate_mw + a.latitude + a.longitude)
    QUALIFY 1 = row_number() OVER (PARTITION BY plant_id ORDER BY
        pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2),
        point_id)
), hours AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', timestamp))::DATE AS day
    FROM weather_history_ingest JOIN weather_points USING (point_id)
), weights AS (
    SELECT h.*, CASE WHEN fuel = 'solar' AND irradiance_w_m2 IS NOT NULL THEN nameplate_mw END AS solar,
           CASE WHEN fuel = 'wind' AND wind_speed_ms IS NOT NULL THEN nameplate_mw END AS wind
    FROM hours h
    LEFT JOIN served s
        ON s.point_id = h.point_id AND operating_date <= day AND (retirement_date IS NULL OR retirement_date > day)
)
SELECT region, timestamp,
       sum(irradiance_w_m2 * solar) / sum(solar) AS irradiance_w_m2, coalesce(sum(solar), 0) AS solar_mw,
       sum(wind_speed_ms * wind) / sum(wind) AS wind_speed_ms, coalesce(sum(wind), 0) AS wind_mw
FROM weights
GROUP BY region, timestamp
