-- uses: curtailment_ingest generation_load_ingest weather_history_ingest
SELECT * EXCLUDE (grid, point_id)
FROM curtailment_ingest
JOIN generation_load_ingest USING (region, timestamp)
JOIN grid_regions USING (region)
JOIN weather_history_ingest USING (point_id, timestamp)
