-- Each place's last good reading and the outcome of its last response.
WITH outcomes AS (
    SELECT location_id, last(outcome ORDER BY requested_at, response_id) AS last_outcome
    FROM parse_weather_responses
    GROUP BY location_id
), good AS (
    SELECT * FROM parse_weather_responses
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT location_id, response_id, requested_at, temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm,
       if(response_id IS NULL, 'fallback', 'open-meteo') AS fonte, last_outcome
FROM outcomes LEFT JOIN good USING (location_id)
