WITH landings AS (
    SELECT 'curtailment_reports' AS feed, region, report_date, landed_at FROM curtailment_reports
    UNION ALL
    SELECT 'fuel_mix', region, report_date, landed_at FROM fuel_mix
    UNION ALL
    SELECT 'load_readings', region, report_date, landed_at FROM load_readings
), delays AS (
    SELECT *, timezone('America/Los_Angeles', landed_at)::DATE - report_date AS delay,
           count(*) OVER (PARTITION BY feed, region, report_date) AS day_rows
    FROM landings
)
SELECT feed, region, min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS report_days, last_date - first_date + 1 - report_days AS missing_days,
       count(*) AS row_count, min(day_rows) AS min_day_rows, max(day_rows) AS max_day_rows,
       count(*) FILTER (delay > 1) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY feed, region
