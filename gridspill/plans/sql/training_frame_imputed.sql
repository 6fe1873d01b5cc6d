-- uses: feature_frame
WITH training AS (
    SELECT * FROM feature_frame WHERE timestamp <= (SELECT max(timestamp) FROM feature_frame) - INTERVAL 1440 HOUR
), regional AS (
    SELECT region, avg(COLUMNS(* EXCLUDE (region, timestamp, is_weekend))) FROM training GROUP BY region
), overall AS (
    SELECT avg(COLUMNS(* EXCLUDE (region, timestamp, is_weekend))) FROM training
)
SELECT region, timestamp, f.hour_of_day, f.day_of_week, f.is_weekend, f.month,
       f.hour_sin, f.hour_cos, f.month_sin, f.month_cos,
       coalesce(f.irradiance_w_m2, r.irradiance_w_m2, o.irradiance_w_m2, 0) AS irradiance_w_m2,
       coalesce(f.wind_speed_ms, r.wind_speed_ms, o.wind_speed_ms, 0) AS wind_speed_ms,
       coalesce(f.temp_c, r.temp_c, o.temp_c, 0) AS temp_c,
       coalesce(f.cloud_cover_pct, r.cloud_cover_pct, o.cloud_cover_pct, 0) AS cloud_cover_pct,
       coalesce(f.demand_mwh, r.demand_mwh, o.demand_mwh, 0) AS demand_mwh,
       coalesce(f.capacity_mwh, r.capacity_mwh, o.capacity_mwh, 0) AS capacity_mwh,
       coalesce(f.solar_mwh, r.solar_mwh, o.solar_mwh, 0) AS solar_mwh,
       coalesce(f.wind_mwh, r.wind_mwh, o.wind_mwh, 0) AS wind_mwh,
       coalesce(f.curtailed_lag_24h, r.curtailed_lag_24h, o.curtailed_lag_24h, 0) AS curtailed_lag_24h,
       coalesce(f.curtailed_roll_7d, r.curtailed_roll_7d, o.curtailed_roll_7d, 0) AS curtailed_roll_7d,
       f.target_curtailed_mwh,
       (10 - list_count([f.irradiance_w_m2, f.wind_speed_ms, f.temp_c, f.cloud_cover_pct, f.demand_mwh, f.capacity_mwh,
                         f.solar_mwh, f.wind_mwh, f.curtailed_lag_24h, f.curtailed_roll_7d]))::INTEGER
           AS imputed_features
FROM feature_frame f LEFT JOIN regional r USING (region) LEFT JOIN overall o ON true
