-- uses: generation_load_ingest
WITH hours AS (
    SELECT region, timestamp, round(demand_mwh - solar_mwh - wind_mwh, 6) AS net,
           timezone('America/Los_Angeles', timezone('UTC', timestamp)) AS clock
    FROM generation_load_ingest
    WHERE net IS NOT NULL
), lows AS (
    SELECT region, clock::DATE AS day, first(timestamp ORDER BY net, timestamp) AS low_timestamp, min(net) AS low_mwh
    FROM hours
    WHERE hour(clock) BETWEEN 10 AND 15
    GROUP BY 1, 2
), peaks AS (
    SELECT region, clock::DATE AS day, first(timestamp ORDER BY net DESC, timestamp) AS peak_timestamp,
           max(net) AS peak_mwh
    FROM hours
    WHERE hour(clock) BETWEEN 16 AND 22
    GROUP BY 1, 2
)
SELECT *, peak_mwh - low_mwh AS ramp_mwh,
       (peak_mwh - low_mwh) / date_diff('hour', low_timestamp, peak_timestamp) AS ramp_mwh_per_hour
FROM lows JOIN peaks USING (region, day)
