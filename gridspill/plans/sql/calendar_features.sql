-- uses: curtailment_ingest calendar
SELECT region, calendar.*
FROM curtailment_ingest JOIN calendar USING (timestamp)
