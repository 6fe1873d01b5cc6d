-- The hours of the newest good forecast of each point and start date.
-- uses: judged_payloads payload_readings
SELECT point_id, start_date, timestamp, irradiance_w_m2, wind_speed_ms, temp_c, cloud_cover_pct
FROM payload_readings
WHERE payload_id IN (
    SELECT first(payload_id ORDER BY fetched_at DESC, payload_id DESC)
    FROM judged_payloads
    WHERE endpoint = 'forecast' AND status = 'ok'
    GROUP BY point_id, start_date)
QUALIFY row_number() OVER (PARTITION BY payload_id, timestamp ORDER BY place DESC) = 1
