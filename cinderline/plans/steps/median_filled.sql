-- The optional measures, with their gaps filled by the medians of the raw table.
SELECT src_pos, coalesce(COLUMNS(* EXCLUDE (src_pos)), median(COLUMNS(* EXCLUDE (src_pos))) OVER ())
FROM (
    SELECT src_pos, velocidade_vento_kmh, precipitacao_mm, ndvi, indice_fwi, latitude, longitude, altitude_m
    FROM values_without_nan
)
