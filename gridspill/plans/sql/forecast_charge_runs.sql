-- uses: baseline_forecast_48h
WITH flagged AS (
    SELECT *, baseline_mwh > 0 AND baseline_mwh > max(baseline_mwh) OVER (PARTITION BY region) / 2 AS worthwhile
    FROM baseline_forecast_48h
), runs AS (
    SELECT region, min(timestamp) AS window_start, max(timestamp) + INTERVAL 1 HOUR AS window_end,
           count(*)::INTEGER AS hours, sum(baseline_mwh) AS free_mwh, max(baseline_mwh) AS peak_mwh
    FROM (SELECT *, count(*) FILTER (NOT worthwhile) OVER (PARTITION BY region ORDER BY timestamp) AS run FROM flagged)
    WHERE worthwhile
    GROUP BY region, run
)
SELECT *, row_number() OVER (PARTITION BY region ORDER BY round(free_mwh, 6) DESC, window_start)::INTEGER AS run_rank
FROM runs
