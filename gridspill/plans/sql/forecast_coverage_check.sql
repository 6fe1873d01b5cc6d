-- uses: weather_forecast_48h load_forecast_as_of
WITH weather AS (
    SELECT point_id, timestamp, irradiance_w_m2 + wind_speed_ms + temp_c + cloud_cover_pct IS NOT NULL AS complete
    FROM weather_forecast_48h
)
SELECT region, point_id, count(complete)::INTEGER AS weather_hours,
       (count(*) FILTER (complete))::INTEGER AS complete_weather_hours, count(demand_mwh)::INTEGER AS demand_hours,
       min(timestamp) FILTER (complete IS NOT TRUE OR demand_mwh IS NULL) AS first_gap, first_gap IS NULL AS ready
FROM (SELECT *, TIMESTAMP '2026-03-29' + to_hours(unnest(range(48))) AS timestamp FROM grid_regions)
LEFT JOIN weather USING (point_id, timestamp)
LEFT JOIN load_forecast_as_of USING (region, timestamp)
GROUP BY region, point_id
