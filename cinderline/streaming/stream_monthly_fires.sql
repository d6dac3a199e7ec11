-- Distinct observations, fires and fire rate by month and land cover once all deliveries have arrived.
SELECT mes::INTEGER AS mes, tipo_cobertura, count(*) AS total_observacoes,
       count(*) FILTER (ocorrencia_foco = 1) AS total_focos,
       round(1000 * sum(ocorrencia_foco) / count(*)) / 10 AS taxa_foco_pct
FROM stream_curate_observations
WHERE mes IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12) AND ocorrencia_foco IN (0, 1)
GROUP BY ALL
