-- The area under the ROC curve of each measure in each season, from the sum of the fires' ranks.
WITH ranked AS (
    SELECT if(mes BETWEEN 5 AND 9, 'Estacao seca', 'Estacao umida') AS estacao, measure, ocorrencia_foco = 1 AS fire,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM first_copies
    UNPIVOT (value FOR measure IN (
        temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, dias_sem_chuva, ndvi, indice_fwi,
        altitude_m
    ))
    WHERE ocorrencia_foco IN (0, 1) AND isfinite(value)
    WINDOW rising AS (PARTITION BY estacao, measure ORDER BY value)
)
SELECT estacao, measure, count(*) FILTER (fire) AS fires, count(*) FILTER (NOT fire) AS non_fires,
       (sum(mean_rank) FILTER (fire) - fires * (fires + 1) / 2) / nullif(fires * non_fires, 0) AS auc
FROM ranked
GROUP BY estacao, measure
