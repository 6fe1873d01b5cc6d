-- uses: curtailment_ingest curtailment_revision_merge
SELECT region, timestamp,
       CASE WHEN o.region IS NULL THEN 'insert' WHEN n.region IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.total_curtailed_mwh AS old_total_mwh, o.transmission_mwh AS old_transmission_mwh,
       o.oversupply_mwh AS old_oversupply_mwh,
       n.total_curtailed_mwh AS new_total_mwh, n.transmission_mwh AS new_transmission_mwh,
       n.oversupply_mwh AS new_oversupply_mwh
FROM curtailment_ingest o FULL JOIN curtailment_revision_merge n USING (region, timestamp)
WHERE o.region IS NULL OR n.region IS NULL
   OR abs(o.total_curtailed_mwh - n.total_curtailed_mwh) > 0.000001
   OR abs(o.transmission_mwh - n.transmission_mwh) > 0.000001
   OR abs(o.oversupply_mwh - n.oversupply_mwh) > 0.000001
