-- Fires and weather readings per one-degree cell and day once both streams have ended.
WITH happenings AS (
    SELECT DISTINCT (received_at AT TIME ZONE 'UTC')::DATE AS day, v.* EXCLUDE (src_pos)
    FROM values_without_nan v JOIN observations USING (src_pos)
    WHERE v.ocorrencia_foco = 1
    UNION ALL BY NAME
    SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS day, lat AS latitude, lon AS longitude, response_id,
           umidade_relativa AS humidity, velocidade_vento_kmh AS wind
    FROM parse_weather_responses JOIN listed_places USING (location_id)
    WHERE outcome = 'ok'
)
SELECT floor(latitude)::INTEGER AS cell_y, floor(longitude)::INTEGER AS cell_x, day, count(ocorrencia_foco) AS fires,
       count(response_id) AS readings, min(humidity) AS min_humidity, max(wind) AS max_wind
FROM happenings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
