SELECT *
FROM (
    SELECT region, timezone('UTC', interval_start) AS timestamp, timezone('UTC', published_at) AS published_at,
           load_forecast_mw AS demand_mwh
    FROM load_forecasts)
WHERE published_at <= TIMESTAMP '2026-03-29' AND NOT isnan(demand_mwh)
  AND timestamp >= TIMESTAMP '2026-03-29' AND timestamp < TIMESTAMP '2026-03-31'
QUALIFY row_number() OVER (PARTITION BY region, timestamp ORDER BY published_at DESC, demand_mwh DESC) = 1
