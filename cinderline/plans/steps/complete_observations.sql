-- The observations that have a temperature, a humidity and a fire flag.
SELECT raw.*
FROM file_values raw JOIN values_without_nan v USING (src_pos)
WHERE v.temperatura_c IS NOT NULL AND v.umidade_relativa IS NOT NULL AND v.ocorrencia_foco IS NOT NULL
