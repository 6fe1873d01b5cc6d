-- uses: report_file_validation
WITH expected AS (
    SELECT *, DATE '2026-03-06' + unnest(range(5))::INTEGER AS report_date
    FROM (SELECT region, unnest(['curtailment', 'fuel_mix', 'load']) AS feed FROM grid_regions)
), attempts AS (
    SELECT v.*, fetched_at FROM report_file_validation v JOIN report_files USING (file_id)
)
SELECT region, feed, report_date, count(file_id) AS attempts,
       coalesce(first(status ORDER BY fetched_at DESC, file_id DESC), 'not_fetched') AS last_status
FROM expected LEFT JOIN attempts USING (region, feed, report_date)
GROUP BY region, feed, report_date
HAVING count(*) FILTER (status = 'ok') = 0
