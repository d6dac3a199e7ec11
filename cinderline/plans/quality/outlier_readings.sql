-- The readings more than three interquartile ranges outside their month's quartiles.
SELECT src_pos, measure, mes::INTEGER AS mes, reading,
       quantile_cont(reading, 0.25) OVER peers AS q1, quantile_cont(reading, 0.75) OVER peers AS q3
FROM first_copies
UNPIVOT (reading FOR measure IN (temperatura_c, umidade_relativa, velocidade_vento_kmh, ndvi, indice_fwi))
WHERE mes IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) AND isfinite(reading)
WINDOW peers AS (PARTITION BY mes, measure)
QUALIFY reading < q1 - 3 * (q3 - q1) - 1e-9 OR reading > q3 + 3 * (q3 - q1) + 1e-9
