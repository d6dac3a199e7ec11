-- The weather measures and the index, rounded to one decimal by their shortest decimal form.
SELECT src_pos,
       coalesce(TRY_CAST(COLUMNS(* EXCLUDE (src_pos))::VARCHAR AS DECIMAL(18, 1))::DOUBLE, COLUMNS(* EXCLUDE (src_pos)))
FROM (
    SELECT src_pos, temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, indice_fwi
    FROM values_without_nan
)
