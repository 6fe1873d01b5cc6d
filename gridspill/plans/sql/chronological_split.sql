-- uses: training_frame
SELECT region, timestamp,
       CASE WHEN timestamp > max(timestamp) OVER () - INTERVAL 1440 HOUR THEN 'test' ELSE 'train' END AS split,
       target_curtailed_mwh
FROM training_frame
