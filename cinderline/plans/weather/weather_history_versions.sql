-- The runs of equal weather rows of each place.
WITH instants AS (
    SELECT location_id, requested_at,
           struct_pack(fonte := if(outcome = 'ok', 'open-meteo', 'fallback'), temperatura_c, umidade_relativa,
                       velocidade_vento_kmh, precipitacao_mm) AS weather
    FROM parse_weather_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY location_id, requested_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY requested_at)
              - row_number() OVER (PARTITION BY location_id, weather ORDER BY requested_at) AS island
    FROM instants
), versions AS (
    SELECT location_id, weather, island, min(requested_at) AS valid_from, count(*) AS lookups FROM islands GROUP BY ALL
)
SELECT location_id, row_number() OVER history AS version_no, valid_from, lead(valid_from) OVER history AS valid_to,
       lookups, weather.*
FROM versions
WINDOW history AS (PARTITION BY location_id ORDER BY valid_from)
