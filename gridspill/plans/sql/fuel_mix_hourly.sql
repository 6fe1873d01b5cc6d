WITH means AS (
    SELECT region, date_trunc('hour', timezone('UTC', interval_start)) AS timestamp, count(*) AS readings,
           avg(if(isnan(COLUMNS('^(.*)_mw$')), NULL, COLUMNS('^(.*)_mw$'))) AS "\1_mwh"
    FROM fuel_mix
    WHERE interval_start IS NOT NULL
    GROUP BY 1, 2
), hours AS (
    SELECT region, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM means
    GROUP BY region
)
SELECT * REPLACE (coalesce(readings, 0) AS readings)
FROM hours LEFT JOIN means USING (region, timestamp)
