-- One summary of the lookups per place and day.
SELECT location_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS lookups,
       count(*) FILTER (outcome = 'ok') AS readings, max(temperatura_c) AS max_temperature,
       min(umidade_relativa) AS min_humidity, avg(velocidade_vento_kmh) AS mean_wind,
       count(*) FILTER (precipitacao_mm > 0) AS rainy_readings,
       last(temperatura_c ORDER BY requested_at, response_id) FILTER (temperatura_c IS NOT NULL) AS last_temperature
FROM parse_weather_responses
GROUP BY ALL
