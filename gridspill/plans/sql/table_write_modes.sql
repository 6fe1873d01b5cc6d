-- uses: curtailment_ingest generation_load_ingest
SELECT step, mode, mode <> 'upsert' AS accepted, copies * (SELECT count(*) FROM curtailment_ingest) AS stored_rows,
       'oversupply_mwh,region,timestamp,total_curtailed_mwh,transmission_mwh' AS stored_columns
FROM (VALUES (1, 'append', 1), (2, 'append', 2), (3, 'replace', 1), (4, 'replace', 1), (5, 'upsert', 1))
    AS writes (step, mode, copies)
UNION ALL
SELECT 6, 'replace', true, count(*), 'demand_mwh,region,solar_mwh,timestamp,wind_mwh'
FROM generation_load_ingest
