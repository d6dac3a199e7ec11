-- The stored values that cannot be true.
SELECT foco_id, column_name, bad_value
FROM (
    SELECT foco_id, COLUMNS(* EXCLUDE (foco_id, altitude_m, tipo_cobertura, risco_classe, data_carga))::DOUBLE
    FROM load_fact_table
) UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (foco_id))))
WHERE CASE column_name
    WHEN 'mes' THEN bad_value NOT BETWEEN 1 AND 12
    WHEN 'ocorrencia_foco' THEN bad_value NOT BETWEEN 0 AND 1
    WHEN 'umidade_relativa' THEN bad_value NOT BETWEEN 0 AND 100
    WHEN 'ndvi' THEN abs(bad_value) > 1
    WHEN 'latitude' THEN abs(bad_value) > 90
    WHEN 'longitude' THEN abs(bad_value) > 180
    WHEN 'temperatura_c' THEN bad_value < -273.1
    ELSE bad_value < 0
END
