-- Hourly curtailment with the local clock time of each row.
-- uses: curtailment_ingest
SELECT *, timezone('America/Los_Angeles', timezone('UTC', timestamp)) AS clock
FROM curtailment_ingest
