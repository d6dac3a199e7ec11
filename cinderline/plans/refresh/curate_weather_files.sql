-- The objects of the files that are complete JSON arrays of objects; a value of the wrong JSON type is null.
WITH documents AS (
    SELECT file_id, written_at, if(json_valid(content), content, 'null') AS document FROM weather_files
), arrays AS (
    SELECT *, json_extract(document, '$[*]') AS items FROM documents WHERE json_type(document) = 'ARRAY'
), records AS (
    SELECT file_id, written_at, unnest(items) AS item, generate_subscripts(items, 1) AS clima_id
    FROM arrays
    WHERE list_bool_and([json_type(entry) = 'OBJECT' FOR entry IN items])
), members AS (
    SELECT file_id, clima_id, written_at, item -> 'regiao' AS regiao, item -> 'fonte' AS fonte,
           item -> 'latitude' AS latitude, item -> 'longitude' AS longitude,
           item -> 'temperatura_c' AS temperatura_c, item -> 'umidade_relativa' AS umidade_relativa,
           item -> 'velocidade_vento_kmh' AS velocidade_vento_kmh, item -> 'precipitacao_mm' AS precipitacao_mm
    FROM records
)
SELECT file_id, clima_id, written_at,
       if(json_type(regiao) = 'VARCHAR', regiao ->> '$', NULL) AS regiao,
       TRY_CAST(COLUMNS(* EXCLUDE (file_id, clima_id, written_at, regiao, fonte))::VARCHAR AS DOUBLE),
       if(json_type(fonte) = 'VARCHAR', fonte ->> '$', NULL) AS fonte
FROM members
