-- The data lines of each day's newest good report, with their numbers by header.
-- uses: report_file_validation parsed_report_fields
WITH chosen AS (
    SELECT file_id, v.feed, v.region, v.report_date
    FROM report_file_validation v JOIN report_files USING (file_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY v.feed, v.region, v.report_date ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT feed, region, report_date,
       max(instant) FILTER (header = 'Interval Start') AS timestamp,
       max(lower(field)) FILTER (header = 'Curtailment Reason') AS reason,
       map_from_entries(list((header, number)) FILTER (number IS NOT NULL)) AS numbers
FROM chosen JOIN parsed_report_fields USING (file_id)
WHERE line > 1
GROUP BY feed, region, report_date, line
