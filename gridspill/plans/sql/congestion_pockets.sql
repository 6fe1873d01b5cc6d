-- uses: timed_reports
WITH RECURSIVE congested AS (
    SELECT plant_id, p.region, latitude, longitude, sum(mwh) AS transmission_mwh
    FROM plants p JOIN timed_reports USING (plant_id)
    WHERE reason = 'local' AND NOT isnan(latitude + longitude)
    GROUP BY 1, 2, 3, 4
    HAVING sum(mwh) > 0
), links AS (
    SELECT a.plant_id, b.plant_id AS neighbour
    FROM congested a JOIN congested b USING (region)
    WHERE 10 >= 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
), reachable AS (
    SELECT plant_id AS origin, plant_id FROM congested
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (plant_id)
)
SELECT plant_id, region, transmission_mwh, pocket_id, count(*) OVER pockets AS pocket_plants,
       sum(transmission_mwh) OVER pockets AS pocket_mwh
FROM congested JOIN (SELECT plant_id, min(origin) AS pocket_id FROM reachable GROUP BY plant_id) USING (plant_id)
WINDOW pockets AS (PARTITION BY pocket_id)
