-- Each lookup that fell back, with the last good reading of its place.
WITH donors AS (
    SELECT * FROM parse_weather_responses
    WHERE outcome = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY location_id, requested_at)
)
SELECT f.response_id, f.location_id, f.requested_at, d.response_id AS donor_id,
       (epoch_us(f.requested_at) - epoch_us(d.requested_at)) // 1000000 AS age_seconds,
       d.temperatura_c, d.umidade_relativa, d.velocidade_vento_kmh, d.precipitacao_mm
FROM parse_weather_responses f
ASOF LEFT JOIN donors d ON f.location_id = d.location_id AND f.requested_at >= d.requested_at
WHERE f.outcome <> 'ok'
