-- One row per array position of every good weather response.
-- uses: judged_payloads
SELECT payload_id, point_id, endpoint, start_date, fetched_at, generate_subscripts(arrays[1], 1) AS place,
       strptime(unnest(arrays[1]), '"%Y-%m-%dT%H:%M"') AS timestamp,
       unnest(arrays[2])::DOUBLE AS irradiance_w_m2,
       unnest(arrays[3])::DOUBLE / 3.6 AS wind_speed_ms,
       unnest(arrays[4])::DOUBLE AS temp_c,
       unnest(arrays[5])::DOUBLE AS cloud_cover_pct
FROM judged_payloads
WHERE status = 'ok'
