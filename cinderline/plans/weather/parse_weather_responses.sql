-- One row per lookup with its outcome, and the four measures of the good answers.
WITH calls AS (
    SELECT DISTINCT *, if(json_valid(body), body, 'null') AS document FROM weather_responses
), members AS (
    SELECT *, json_type(document, '$.current') AS current_kind,
           [json_extract(document, '$.current.' || name)::VARCHAR
            FOR name IN ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation']] AS texts
    FROM calls
), judged AS (
    SELECT *,
           CASE WHEN error IS NOT NULL OR http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'failed'
                WHEN json_type(document) <> 'OBJECT' OR current_kind <> 'OBJECT' THEN 'malformed'
                WHEN list_count(texts) < 4 THEN 'incomplete'
                WHEN list_bool_and([regexp_matches(text, '^(null|-?\d)') FOR text IN texts]) THEN 'ok'
                ELSE 'malformed' END AS outcome,
           if(outcome = 'ok', TRY_CAST(texts AS DOUBLE[]), NULL) AS measures
    FROM members
)
SELECT response_id, location_id, requested_at, logged_at, outcome, measures[1] AS temperatura_c,
       measures[2] AS umidade_relativa, measures[3] AS velocidade_vento_kmh, measures[4] AS precipitacao_mm
FROM judged
