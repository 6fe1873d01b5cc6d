-- Each distinct weather response with its five arrays, time first, and its status.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM weather_payloads)
), extracted AS (
    SELECT * EXCLUDE (body, document), json_type(document) AS kind,
           list_transform(
               json_extract(document, ['$.hourly.time', '$.hourly.shortwave_radiation', '$.hourly.wind_speed_10m',
                                       '$.hourly.temperature_2m', '$.hourly.cloud_cover']),
               lambda field: CASE WHEN json_type(field) = 'ARRAY' THEN json_extract(field, '$[*]') END) AS arrays,
           json_extract(document, '$.hourly_units') AS units
    FROM documents
)
SELECT *, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
    WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN list_count(arrays) < 5 THEN 'missing_field'
    WHEN list_unique(list_transform(arrays, lambda entries: len(entries))) > 1 THEN 'ragged'
    WHEN len(list_filter(arrays[1], lambda entry:
             regexp_full_match(entry, '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d"')
             AND try_strptime(entry, '"%Y-%m-%dT%H:%M"') IS NOT NULL)) < len(arrays[1])
      OR len(list_filter(flatten(arrays[2:]), lambda entry:
             json_type(entry) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) > 0 THEN 'bad_value'
    ELSE 'ok' END AS status
FROM extracted
