-- One keyed weather row per listed place, from its latest lookup.
WITH latest AS (
    SELECT * FROM parse_weather_responses
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY location_id) AS clima_id, location_id, regiao,
       lat AS latitude, lon AS longitude,
       temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm,
       if(outcome = 'ok', 'open-meteo', 'fallback') AS fonte, coalesce(outcome, 'unanswered') AS outcome
FROM listed_places LEFT JOIN latest USING (location_id)
