-- The distinct, complete observations with their standard cover and, where they have an index, their risk class.
SELECT f.* EXCLUDE (src_pos) REPLACE (s.tipo_cobertura AS tipo_cobertura),
       if(f.indice_fwi IS NULL, NULL, risco_classe) AS risco_classe
FROM first_copies f JOIN standard_covers s USING (src_pos) JOIN raw_risk_classes USING (src_pos)
WHERE temperatura_c IS NOT NULL AND umidade_relativa IS NOT NULL AND ocorrencia_foco IS NOT NULL
