-- uses: root_cause_tags forecast_hour_causes
WITH parts AS (
    SELECT request_id, region, regexp_extract(
        asked_time,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(?::[0-5]\d)?(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?$',
        ['minute', 'zone']) AS part
    FROM (SELECT DISTINCT * FROM cause_requests)
), asked AS (
    SELECT request_id, region, date_trunc('hour', timezone('UTC',
        try_cast(part.minute || ':00' || coalesce(nullif(part.zone, ''), '+00:00') AS TIMESTAMPTZ))) AS timestamp
    FROM parts
), answers AS (
    SELECT region, timestamp, type, source FROM root_cause_tags WHERE timestamp < TIMESTAMP '2026-03-29'
    UNION ALL
    SELECT region, timestamp, type, 'forecast' FROM forecast_hour_causes
)
SELECT request_id, region, timestamp, type,
       CASE WHEN timestamp IS NULL THEN 'bad_time' ELSE coalesce(source, 'no_data') END AS source
FROM asked LEFT JOIN answers USING (region, timestamp)
