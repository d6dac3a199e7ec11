-- One reading per listed place and time, from the lookup log or else from the old staged files.
WITH originals AS (
    SELECT file_id FROM weather_files QUALIFY row_number() OVER (PARTITION BY content ORDER BY written_at, file_id) = 1
), places AS (
    SELECT regiao, lat, lon, min(location_id) AS location_id FROM listed_places GROUP BY ALL
), candidates AS (
    SELECT location_id, requested_at AS read_at, 'log' AS origin, response_id AS source_id, 0 AS place_in_file,
           temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm
    FROM parse_weather_responses SEMI JOIN locations USING (location_id)
    WHERE outcome = 'ok'
    UNION ALL
    SELECT location_id, written_at, 'file', file_id, clima_id,
           temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm
    FROM curate_weather_files f JOIN originals USING (file_id)
    JOIN places p ON f.regiao IS NOT DISTINCT FROM p.regiao AND latitude = lat AND longitude = lon
)
SELECT * EXCLUDE (place_in_file) FROM candidates
WHERE coalesce(temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, read_at ORDER BY origin DESC, source_id DESC, place_in_file DESC
) = 1
