-- uses: judged_payloads
WITH declarations AS (
    SELECT endpoint, payload_id, point_id, units,
           unnest(['temperature_2m', 'shortwave_radiation', 'wind_speed_10m', 'cloud_cover']) AS variable,
           unnest(['°C', 'W/m²', 'km/h', '%']) AS usual
    FROM judged_payloads
    WHERE status = 'ok'
)
SELECT endpoint, variable, unit, unit = usual AS expected, count(DISTINCT payload_id) AS payloads,
       count(DISTINCT point_id) AS points
FROM (
    SELECT *, CASE WHEN json_type(units, '$.' || variable) = 'VARCHAR' THEN json_extract_string(units, '$.' || variable)
                   ELSE 'undeclared' END AS unit
    FROM declarations)
GROUP BY endpoint, variable, unit, usual
