-- uses: judged_payloads weather_history_ingest
WITH requests AS (
    SELECT point_id, NOT bool_or(status = 'ok') AS failed
    FROM judged_payloads
    WHERE endpoint = 'archive' AND start_date <= DATE '2026-03-28' AND end_date >= DATE '2025-03-28'
    GROUP BY point_id, start_date, end_date
), points AS (
    SELECT point_id, count(*) FILTER (failed) AS failed_requests FROM requests GROUP BY point_id
)
SELECT p.point_id, CASE WHEN failed_requests > 0 THEN 'failed' ELSE 'stored' END AS status, failed_requests,
       count(timestamp) AS row_count, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM points p
LEFT JOIN weather_history_ingest w
    ON w.point_id = p.point_id AND failed_requests = 0
    AND timestamp::DATE BETWEEN DATE '2025-03-28' AND DATE '2026-03-28'
GROUP BY p.point_id, failed_requests
