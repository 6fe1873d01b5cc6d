-- uses: coming_hours baseline_forecast_48h calendar generation_load_ingest weather_forecast_48h load_forecast_as_of
WITH last_day AS (
    SELECT region, hour(timestamp) AS utc_hour, arg_max(solar_mwh, timestamp) AS solar_mwh,
           arg_max(wind_mwh, timestamp) AS wind_mwh, arg_max(demand_mwh, timestamp) AS demand_mwh
    FROM generation_load_ingest
    WHERE timestamp < TIMESTAMP '2026-03-29'
    GROUP BY 1, 2
), last_week AS (
    SELECT region, avg(total_curtailed_mwh) AS curtailed_roll_7d
    FROM curtailment_ingest
    WHERE timestamp >= TIMESTAMP '2026-03-22' AND timestamp < TIMESTAMP '2026-03-29'
    GROUP BY region
)
SELECT h.region, calendar.*, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct,
       coalesce(f.demand_mwh, l.demand_mwh) AS demand_mwh,
       (SELECT coalesce(sum(if(isnan(nameplate_mw), NULL, nameplate_mw)), 0)
        FROM plants p
        WHERE p.region = h.region AND operating_date <= day AND (retirement_date IS NULL OR retirement_date > day)
       ) AS capacity_mwh,
       solar_mwh, wind_mwh,
       CASE WHEN h.timestamp < TIMESTAMP '2026-03-30' THEN baseline_mwh END AS curtailed_lag_24h, curtailed_roll_7d
FROM (SELECT *, clock::DATE AS day, hour(timestamp) AS utc_hour FROM coming_hours) h
JOIN baseline_forecast_48h USING (region, timestamp)
JOIN calendar USING (timestamp)
LEFT JOIN grid_regions USING (region)
LEFT JOIN weather_forecast_48h USING (point_id, timestamp)
LEFT JOIN load_forecast_as_of f USING (region, timestamp)
LEFT JOIN last_day l USING (region, utc_hour)
LEFT JOIN last_week USING (region)
