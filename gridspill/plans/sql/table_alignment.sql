-- uses: curtailment_ingest generation_load_ingest weather_history_ingest
SELECT region, timestamp, c.region IS NOT NULL AS in_curtailment, g.region IS NOT NULL AS in_generation_load,
       w.region IS NOT NULL AS in_weather
FROM curtailment_ingest c
FULL JOIN generation_load_ingest g USING (region, timestamp)
FULL JOIN (SELECT * FROM weather_history_ingest JOIN grid_regions USING (point_id)) w USING (region, timestamp)
WHERE c.region IS NULL OR g.region IS NULL OR w.region IS NULL
