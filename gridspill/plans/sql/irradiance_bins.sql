-- uses: aligned_hours
SELECT region, floor(irradiance_w_m2 / 100)::BIGINT * 100 AS bin_start, count(*) AS hours,
       avg(total_curtailed_mwh) AS mean_curtailed_mwh, max(total_curtailed_mwh) AS max_curtailed_mwh,
       count(*) FILTER (total_curtailed_mwh > 0) / count(*) AS curtailed_share
FROM aligned_hours
WHERE irradiance_w_m2 IS NOT NULL
GROUP BY 1, 2
