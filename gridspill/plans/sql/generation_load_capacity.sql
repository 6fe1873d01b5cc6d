-- uses: generation_load_ingest
SELECT * EXCLUDE (day), (
    SELECT coalesce(sum(if(isnan(nameplate_mw), NULL, nameplate_mw)), 0)
    FROM plants p
    WHERE p.region = h.region AND operating_date <= day AND (retirement_date IS NULL OR retirement_date > day)
) AS capacity_mwh
FROM (SELECT *, timezone('America/Los_Angeles', timezone('UTC', timestamp))::DATE AS day FROM generation_load_ingest) h
