-- uses: parsed_report_fields
WITH needed (feed, header, kind) AS (
    VALUES ('curtailment', 'Interval Start', 'time'), ('curtailment', 'Curtailment Reason', 'text'),
           ('curtailment', 'Curtailment MWH', 'number'),
           ('fuel_mix', 'Interval Start', 'time'), ('fuel_mix', 'Solar', 'number'), ('fuel_mix', 'Wind', 'number'),
           ('load', 'Interval Start', 'time'), ('load', 'Load', 'number')
), contents AS (
    SELECT file_id, max(line) - 1 AS lines, bool_or(ragged) AS ragged,
           list(header ORDER BY header) FILTER (line = 1 AND kind IS NOT NULL) AS found,
           bool_or(line > 1 AND field <> ''
                   AND (kind = 'time' AND instant IS NULL OR kind = 'number' AND number IS NULL)) AS junk
    FROM parsed_report_fields JOIN report_files USING (file_id) LEFT JOIN needed USING (feed, header)
    GROUP BY file_id
)
SELECT file_id, feed, region, report_date,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN lines IS NULL THEN 'empty'
            WHEN (found = wanted) IS NOT TRUE THEN 'bad_header'
            WHEN ragged THEN 'ragged'
            WHEN junk THEN 'bad_value'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN lines END AS data_lines
FROM report_files
LEFT JOIN contents USING (file_id)
LEFT JOIN (SELECT feed, list(header ORDER BY header) AS wanted FROM needed GROUP BY feed) USING (feed)
