-- How each file's header differs from the thirteen file columns.
WITH files AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (is_header), []) AS names,
           count(*) FILTER (NOT is_header) AS data_lines,
           ['mes', 'temperatura_c', 'umidade_relativa', 'velocidade_vento_kmh', 'precipitacao_mm', 'dias_sem_chuva',
            'ndvi', 'indice_fwi', 'latitude', 'longitude', 'altitude_m', 'tipo_cobertura',
            'ocorrencia_foco'] AS expected
    FROM (SELECT DISTINCT file_id FROM observation_lines) LEFT JOIN line_fields USING (file_id)
    GROUP BY file_id
)
SELECT file_id,
       list_sort([name FOR name IN names IF name IN expected]) = list_sort(expected) AS accepted,
       coalesce(array_to_string(list_sort([name FOR name IN expected IF name NOT IN names]), ','), '')
           AS missing_columns,
       len([name FOR name IN names IF name NOT IN expected])::INTEGER AS extra_columns,
       data_lines
FROM files
