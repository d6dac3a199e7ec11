-- The data lines of accepted files that have no open quote, no surplus field and no text in place of a number.
WITH paired AS (
    SELECT d.src_pos, file_id, unnest(h.fields) AS name, unnest(d.fields) AS field
    FROM line_fields d JOIN line_fields h USING (file_id) JOIN check_file_headers USING (file_id)
    WHERE accepted AND h.is_header AND NOT d.is_header AND d.quotes_closed AND len(d.fields) <= len(h.fields)
), present AS (
    SELECT src_pos, file_id, name,
           if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, field) AS value
    FROM paired
), named AS (
    PIVOT present
    ON name IN (mes, temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, dias_sem_chuva, ndvi,
                indice_fwi, latitude, longitude, altitude_m, tipo_cobertura, ocorrencia_foco)
    USING max(value)
    GROUP BY src_pos, file_id
)
SELECT src_pos, file_id,
       TRY_CAST(COLUMNS(* EXCLUDE (src_pos, file_id, tipo_cobertura, ocorrencia_foco)) AS DOUBLE),
       tipo_cobertura, TRY_CAST(ocorrencia_foco AS DOUBLE) AS ocorrencia_foco
FROM named
WHERE regexp_full_match(
    coalesce(COLUMNS(* EXCLUDE (src_pos, file_id, tipo_cobertura)), '0'),
    '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *'
)
