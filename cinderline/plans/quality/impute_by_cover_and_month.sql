-- Each gap with the median of its land cover and month, or else of the whole table.
WITH medians AS (
    SELECT src_pos, measure, value,
           median(value) FILTER (isfinite(value)) OVER (PARTITION BY measure, mes, cover) AS of_group,
           median(value) FILTER (isfinite(value)) OVER (PARTITION BY measure) AS of_table
    FROM (SELECT f.*, s.tipo_cobertura AS cover FROM first_copies f JOIN standard_covers s USING (src_pos))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (velocidade_vento_kmh, precipitacao_mm, ndvi, indice_fwi))
)
SELECT src_pos, measure, coalesce(of_group, of_table) AS filled,
       CASE WHEN of_group IS NOT NULL THEN 'group' WHEN of_table IS NOT NULL THEN 'table' ELSE 'none' END AS basis
FROM medians
WHERE value IS NULL
