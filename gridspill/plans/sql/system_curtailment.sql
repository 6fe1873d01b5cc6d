-- uses: curtailment_ingest
SELECT 'CAISO' AS region, timestamp, sum(total_curtailed_mwh) AS total_curtailed_mwh,
       sum(transmission_mwh) AS transmission_mwh, sum(oversupply_mwh) AS oversupply_mwh
FROM curtailment_ingest
GROUP BY timestamp
