-- The Pearson correlation of the mean ranks of each pair of measures.
-- A row without a position has no rank, and names every pair even if no observation is complete.
WITH complete AS (
    SELECT src_pos, measure, value
    FROM (SELECT * FROM first_copies UNION ALL BY NAME SELECT NULL AS src_pos)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, dias_sem_chuva, ndvi, indice_fwi,
        ocorrencia_foco
    ))
    WHERE isfinite(value) OR src_pos IS NULL
    QUALIFY count(*) OVER (PARTITION BY src_pos) = 8
), ranked AS (
    SELECT src_pos, measure, if(value IS NULL, NULL, (rank() OVER rising + count(*) OVER rising) / 2) AS mean_rank
    FROM complete
    WINDOW rising AS (PARTITION BY measure ORDER BY value NULLS LAST)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.src_pos) AS row_count,
       nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS correlation
FROM ranked a JOIN ranked b ON a.src_pos IS NOT DISTINCT FROM b.src_pos AND a.measure < b.measure
GROUP BY ALL
