-- uses: curtailment_ingest
SELECT c.region, c.timestamp, c.total_curtailed_mwh, y.total_curtailed_mwh AS curtailed_lag_24h,
       CASE WHEN c.timestamp >= min(c.timestamp) OVER (PARTITION BY c.region) + INTERVAL 168 HOUR
            THEN avg(c.total_curtailed_mwh) OVER (
                PARTITION BY c.region ORDER BY c.timestamp
                RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
       END AS curtailed_roll_7d
FROM curtailment_ingest c
LEFT JOIN curtailment_ingest y ON y.region = c.region AND y.timestamp = c.timestamp - INTERVAL 24 HOUR
