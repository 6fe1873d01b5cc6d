SELECT curtailment_type, curtailment_reason, fuel_type,
       CASE lower(curtailment_reason) WHEN 'local' THEN 'transmission' WHEN 'system' THEN 'oversupply'
            ELSE 'unattributed' END AS maps_to,
       count(*) AS row_count, count(DISTINCT region) AS regions,
       count(*) - count(if(isnan(curtailment_mwh), NULL, curtailment_mwh)) AS missing_amounts,
       coalesce(sum(if(isnan(curtailment_mwh), NULL, curtailment_mwh)), 0) AS curtailed_mwh,
       max(if(isnan(curtailment_mw), NULL, curtailment_mw)) AS max_mw
FROM curtailment_reports
GROUP BY curtailment_type, curtailment_reason, fuel_type
