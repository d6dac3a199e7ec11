-- DBSCAN from all pairs of neighbours: each core point takes the lowest id of its core neighbours until none changes.
WITH RECURSIVE points AS (
    SELECT min(src_pos) AS point_id, mes::INTEGER AS mes, latitude, longitude
    FROM mapped_observations
    WHERE ocorrencia_foco = 1 AND mes IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
    GROUP BY ALL
), neighbours AS MATERIALIZED (
    SELECT a.point_id, b.point_id AS other,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(a.latitude - b.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
       ))))::BIGINT AS distance_m
    FROM (SELECT *, floor(latitude * 20) + unnest([-1, 0, 1]) AS strip FROM points) a
    JOIN points b ON a.mes = b.mes AND a.strip = floor(b.latitude * 20)
    WHERE distance_m <= 5000
), core(point_id, cluster_id) USING KEY (point_id) AS (
    SELECT point_id, point_id FROM neighbours GROUP BY point_id HAVING count(*) >= 4
    UNION ALL
    SELECT n.other, min(c.cluster_id)
    FROM core c JOIN neighbours n ON n.point_id = c.point_id JOIN recurring.core known ON known.point_id = n.other
    WHERE c.cluster_id < known.cluster_id
    GROUP BY n.other
)
SELECT p.*,
       CASE WHEN bool_or(c.point_id = p.point_id) THEN 'core' WHEN count(c.point_id) > 0 THEN 'border'
            ELSE 'noise' END AS role,
       min(c.cluster_id) AS cluster_id
FROM points p JOIN neighbours n ON n.point_id = p.point_id LEFT JOIN core c ON c.point_id = n.other
GROUP BY ALL
