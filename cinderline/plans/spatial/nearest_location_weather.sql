-- Each observation with the nearest of the places with live weather within 50 km, which is under half a degree north.
WITH places AS MATERIALIZED (
    SELECT * FROM extract_weather
    WHERE fonte <> 'fallback' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT src_pos, location_id,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(o.latitude - p.latitude) / 2) ^ 2
           + cos(radians(o.latitude)) * cos(radians(p.latitude)) * sin(radians(o.longitude - p.longitude) / 2) ^ 2
       ))))::BIGINT AS distance_m,
       p.temperatura_c AS current_temperature, p.umidade_relativa AS current_humidity
    FROM mapped_observations o JOIN places p ON o.latitude BETWEEN p.latitude - 0.5 AND p.latitude + 0.5
), nearest AS (
    SELECT * FROM pairs
    WHERE distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY distance_m, location_id) = 1
)
SELECT * FROM (SELECT src_pos FROM mapped_observations) LEFT JOIN nearest USING (src_pos)
