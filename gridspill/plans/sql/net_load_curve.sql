-- uses: generation_load_ingest curtailment_ingest
SELECT region, date_trunc('month', clock)::DATE AS month, hour(clock)::INTEGER AS hour, count(*) AS hours,
       avg(demand_mwh) AS mean_demand_mwh, avg(solar_mwh) AS mean_solar_mwh, avg(wind_mwh) AS mean_wind_mwh,
       avg(demand_mwh - solar_mwh - wind_mwh) AS mean_net_load_mwh, avg(total_curtailed_mwh) AS mean_curtailed_mwh
FROM (SELECT *, timezone('America/Los_Angeles', timezone('UTC', timestamp)) AS clock FROM generation_load_ingest)
LEFT JOIN curtailment_ingest USING (region, timestamp)
WHERE demand_mwh - solar_mwh - wind_mwh IS NOT NULL
GROUP BY 1, 2, 3
