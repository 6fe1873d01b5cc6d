-- uses: aligned_hours
SELECT region, count(*) AS hours,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (SELECT region, irradiance_w_m2 AS x, total_curtailed_mwh AS y FROM aligned_hours)
WHERE x IS NOT NULL
GROUP BY region
