-- The one-degree cells with fires more than 50 km from every listed place, and the site with most of them.
WITH sites AS (
    SELECT latitude, longitude, count(*) AS burned FROM mapped_observations WHERE ocorrencia_foco = 1 GROUP BY ALL
), places AS MATERIALIZED (
    SELECT lat AS latitude, lon AS longitude FROM listed_places
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), watched AS (
    SELECT s.latitude, s.longitude, min(
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(s.latitude - p.latitude) / 2) ^ 2
           + cos(radians(s.latitude)) * cos(radians(p.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ^ 2
       ))))::BIGINT) AS distance_m
    FROM sites s JOIN places p ON s.latitude BETWEEN p.latitude - 0.5 AND p.latitude + 0.5
    GROUP BY ALL
), cells AS (
    SELECT floor(latitude)::INTEGER AS cell_y, floor(longitude)::INTEGER AS cell_x, *,
           sum(burned) OVER (PARTITION BY cell_y, cell_x) AS fires
    FROM sites LEFT JOIN watched USING (latitude, longitude)
)
SELECT cell_y, cell_x, fires::BIGINT AS fires, (sum(burned) OVER cell)::BIGINT AS unwatched_fires, latitude, longitude
FROM cells
WHERE distance_m IS NULL OR distance_m > 50000
WINDOW cell AS (PARTITION BY cell_y, cell_x)
QUALIFY row_number() OVER (cell ORDER BY burned DESC, latitude, longitude) = 1
