-- Each reading with the aggregates of its place's readings in the trailing 72 hours.
SELECT response_id, location_id, requested_at, count(*) OVER span AS readings,
       avg(temperatura_c) OVER span AS mean_temperature, min(umidade_relativa) OVER span AS min_humidity,
       max(velocidade_vento_kmh) OVER span AS max_wind,
       count(*) FILTER (precipitacao_mm > 0) OVER span AS rainy_readings
FROM parse_weather_responses
WHERE outcome = 'ok'
WINDOW span AS (
    PARTITION BY location_id ORDER BY epoch_us(requested_at)
    RANGE BETWEEN 72 * 3600000000 - 1 PRECEDING AND CURRENT ROW
)
