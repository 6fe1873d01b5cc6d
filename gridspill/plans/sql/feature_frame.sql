-- Every aligned hour with its features, some of them null, and its target.
-- uses: aligned_hours calendar_features generation_load_capacity lag_features
SELECT c.*, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct,
       a.demand_mwh, capacity_mwh, a.solar_mwh, a.wind_mwh,
       curtailed_lag_24h, curtailed_roll_7d, a.total_curtailed_mwh AS target_curtailed_mwh
FROM aligned_hours a
JOIN calendar_features c USING (region, timestamp)
JOIN generation_load_capacity USING (region, timestamp)
JOIN lag_features USING (region, timestamp)
