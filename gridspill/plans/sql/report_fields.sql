-- One row per field of every non-empty line of every downloaded report; line 1 is the header.
WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM report_files
), lines AS (
    SELECT file_id, string_split(lines[1], ',') AS headers, generate_subscripts(lines, 1) AS line,
           string_split(unnest(lines), ',') AS fields
    FROM files
)
SELECT file_id, line, len(fields) <> len(headers) AS ragged, unnest(headers) AS header, unnest(fields) AS field
FROM lines
