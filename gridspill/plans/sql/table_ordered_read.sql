-- uses: curtailment_ingest
SELECT row_number() OVER (ORDER BY timestamp, region) AS position, *
FROM curtailment_ingest
