-- Each fire with the last reading logged in its cell in the 24 hours before it arrived.
WITH fires AS (
    SELECT src_pos, floor(latitude) AS y, floor(longitude) AS x
    FROM first_copies
    WHERE ocorrencia_foco = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), readings AS (
    SELECT *, floor(lat) AS y, floor(lon) AS x
    FROM parse_weather_responses JOIN listed_places USING (location_id)
    WHERE outcome = 'ok'
)
SELECT src_pos, received_at, response_id, logged_at, r.umidade_relativa AS current_humidity,
       r.velocidade_vento_kmh AS current_wind
FROM fires f
JOIN observations USING (src_pos)
LEFT JOIN readings r ON f.y = r.y AND f.x = r.x AND logged_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY logged_at DESC, response_id DESC) = 1
