-- Report fields with their value as a time and as a number; null where they are not one.
-- uses: report_fields
SELECT *,
       CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN timezone('UTC', try_cast(field AS TIMESTAMPTZ)) END AS instant,
       CASE WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(field AS DOUBLE) END AS number
FROM report_fields
