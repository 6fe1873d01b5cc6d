-- uses: newest_forecast_readings
SELECT * EXCLUDE (start_date)
FROM newest_forecast_readings
WHERE start_date = DATE '2026-03-29' AND timestamp >= TIMESTAMP '2026-03-29' AND timestamp < TIMESTAMP '2026-03-31'
