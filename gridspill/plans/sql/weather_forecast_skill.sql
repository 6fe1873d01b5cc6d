-- uses: newest_forecast_readings weather_history_ingest
WITH forecasts AS (
    SELECT *, (timestamp::DATE - start_date + 1)::INTEGER AS lead_day
    FROM newest_forecast_readings
        UNPIVOT (expected FOR variable IN (irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct))
), observations AS (
    SELECT *
    FROM weather_history_ingest
        UNPIVOT (observed FOR variable IN (irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct))
)
SELECT region, variable, lead_day, count(*) AS pairs, avg(abs(expected - observed)) AS mae,
       sqrt(avg(pow(expected - observed, 2))) AS rmse
FROM forecasts JOIN observations USING (point_id, timestamp, variable) JOIN weather_points USING (point_id)
WHERE lead_day IN (1, 2)
GROUP BY region, variable, lead_day
