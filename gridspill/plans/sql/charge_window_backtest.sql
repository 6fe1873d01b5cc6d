-- uses: lag_features local_curtailment
WITH hours AS (
    SELECT l.*, clock::DATE AS day, sum(l.total_curtailed_mwh) OVER days AS day_mwh,
           coalesce(curtailed_lag_24h > greatest(max(curtailed_lag_24h) OVER days / 2, 0), false) AS worthwhile
    FROM lag_features l JOIN local_curtailment USING (region, timestamp)
    WHERE timestamp = date_trunc('hour', timestamp)
    WINDOW days AS (PARTITION BY region, clock::DATE)
), starts AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY region, day ORDER BY timestamp)
              IS DISTINCT FROM timestamp - INTERVAL 1 HOUR AS opens
    FROM hours
    WHERE worthwhile
)
SELECT region, day, min(timestamp) AS window_start, max(timestamp) + INTERVAL 1 HOUR AS window_end,
       sum(curtailed_lag_24h) AS promised_mwh, sum(total_curtailed_mwh) AS captured_mwh, day_mwh,
       CASE WHEN day_mwh > 0 THEN captured_mwh / day_mwh END AS capture_share
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region, day ORDER BY timestamp) AS run FROM starts)
GROUP BY region, day, day_mwh, run
QUALIFY row_number() OVER (PARTITION BY region, day ORDER BY max(curtailed_lag_24h) DESC, run) = 1
