-- The curtailment report rows that have a time, with NaN read as missing.
SELECT region, report_date, plant_id, timezone('UTC', interval_start) AS timestamp,
       lower(curtailment_reason) AS reason, lower(fuel_type) AS fuel,
       if(isnan(curtailment_mwh), NULL, curtailment_mwh) AS mwh
FROM curtailment_reports
WHERE interval_start IS NOT NULL
