-- uses: judged_payloads
SELECT payload_id, point_id, endpoint, status, CASE WHEN status = 'ok' THEN len(arrays[1])::INTEGER END AS hours
FROM judged_payloads
