-- uses: training_frame
WITH cells AS (
    SELECT region, timestamp, name, value
    FROM training_frame UNPIVOT (value FOR name IN (
        capacity_mwh, cloud_cover_pct, curtailed_lag_24h, curtailed_roll_7d, demand_mwh, irradiance_w_m2, solar_mwh,
        target_curtailed_mwh, temp_c, wind_mwh, wind_speed_ms))
)
SELECT region, a.name AS column_a, b.name AS column_b, count(*) AS hours,
       CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (region, timestamp)
WHERE a.name < b.name
GROUP BY 1, 2, 3
