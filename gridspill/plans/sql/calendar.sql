-- The calendar features of every reported instant and of the 48 hours of the forecast.
-- uses: timed_reports
WITH instants AS (
    SELECT timestamp FROM timed_reports
    UNION
    SELECT TIMESTAMP '2026-03-29' + to_hours(unnest(range(48)))
)
SELECT timestamp, hour(clock)::INTEGER AS hour_of_day, (isodow(clock) - 1)::INTEGER AS day_of_week,
       isodow(clock) >= 6 AS is_weekend, month(clock)::INTEGER AS month,
       round(sin(2 * pi() * hour(clock) / 24), 9) + 0.0 AS hour_sin,
       round(cos(2 * pi() * hour(clock) / 24), 9) + 0.0 AS hour_cos,
       round(sin(2 * pi() * month(clock) / 12), 9) + 0.0 AS month_sin,
       round(cos(2 * pi() * month(clock) / 12), 9) + 0.0 AS month_cos
FROM (SELECT timestamp, timezone('America/Los_Angeles', timezone('UTC', timestamp)) AS clock FROM instants)
