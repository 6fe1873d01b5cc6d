-- uses: weather_history_ingest
SELECT region, timestamp, count(*) AS points, avg(irradiance_w_m2) AS irradiance_w_m2,
       avg(wind_speed_ms) AS wind_speed_ms, avg(temp_c) AS temp_c, avg(cloud_cover_pct) AS cloud_cover_pct
FROM weather_history_ingest JOIN weather_points USING (point_id)
GROUP BY region, timestamp
