-- The monthly totals counted afresh, before and after the fixes.
WITH sides AS (
    SELECT false AS fixed, * EXCLUDE (src_pos) FROM values_without_nan
    UNION
    SELECT true, * EXCLUDE (src_pos, origin, fix_id) FROM merge_observation_fixes
)
SELECT mes::INTEGER AS mes,
       count(*) FILTER (NOT fixed) AS observations_before, count(*) FILTER (fixed) AS observations_after,
       count(*) FILTER (NOT fixed AND ocorrencia_foco = 1) AS fires_before,
       count(*) FILTER (fixed AND ocorrencia_foco = 1) AS fires_after
FROM sides
WHERE mes IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) AND ocorrencia_foco IN (0, 1)
  AND temperatura_c IS NOT NULL AND umidade_relativa IS NOT NULL
GROUP BY ALL
