-- uses: curtailment_ingest
SELECT * FROM curtailment_ingest
