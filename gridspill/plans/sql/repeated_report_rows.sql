SELECT region, report_date, count(*) AS row_count, count(*) FILTER (nth > 1) AS surplus_rows, max(nth) AS max_copies,
       coalesce(sum(if(isnan(curtailment_mwh), NULL, curtailment_mwh))
                FILTER (nth > 1 AND interval_start IS NOT NULL), 0) AS surplus_mwh
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region, report_date, plant_id, interval_start, interval_end, curtailment_type, curtailment_reason,
                     fuel_type, curtailment_mwh, curtailment_mw) AS nth
    FROM curtailment_reports)
GROUP BY region, report_date
HAVING max(nth) > 1
