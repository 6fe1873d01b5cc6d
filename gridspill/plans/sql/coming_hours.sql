-- The 48 hours of the forecast for every region with earlier curtailment.
-- uses: curtailment_ingest
SELECT *, timezone('America/Los_Angeles', timezone('UTC', timestamp)) AS clock
FROM (
    SELECT region, TIMESTAMP '2026-03-29' + to_hours(unnest(range(48))) AS timestamp
    FROM (SELECT DISTINCT region FROM curtailment_ingest WHERE timestamp < TIMESTAMP '2026-03-29'))
