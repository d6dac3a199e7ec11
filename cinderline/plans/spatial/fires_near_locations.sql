-- The observations within 5 km of each place, which is under a twentieth of a degree north.
WITH places AS MATERIALIZED (
    SELECT location_id, lat AS latitude, lon AS longitude FROM listed_places
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT location_id, ocorrencia_foco,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(o.latitude - p.latitude) / 2) ^ 2
           + cos(radians(o.latitude)) * cos(radians(p.latitude)) * sin(radians(o.longitude - p.longitude) / 2) ^ 2
       ))))::BIGINT AS distance_m
    FROM mapped_observations o JOIN places p ON o.latitude BETWEEN p.latitude - 0.05 AND p.latitude + 0.05
    WHERE ocorrencia_foco IN (0, 1) AND distance_m <= 5000
)
SELECT location_id, count(distance_m) AS row_count, count(*) FILTER (ocorrencia_foco = 1) AS fires,
       avg(ocorrencia_foco) AS fire_rate, min(distance_m) FILTER (ocorrencia_foco = 1) AS nearest_fire_m
FROM places LEFT JOIN pairs USING (location_id)
GROUP BY location_id
