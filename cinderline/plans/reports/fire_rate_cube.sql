-- Fire rates for every combination of season, land cover and risk class, with all subtotals.
SELECT grouping(estacao, tipo_cobertura, risco_classe)::INTEGER AS rolled_up, estacao, tipo_cobertura, risco_classe,
       count(*) AS facts, sum(ocorrencia_foco)::BIGINT AS fires,
       round(1000 * sum(ocorrencia_foco) / count(*)) / 10 AS fire_rate_pct,
       round(10 * sum(indice_fwi) / count(indice_fwi)) / 10 AS mean_fwi
FROM (SELECT *, if(mes BETWEEN 5 AND 9, 'Estacao seca', 'Estacao umida') AS estacao FROM load_fact_table)
GROUP BY CUBE (estacao, tipo_cobertura, risco_classe)
HAVING count(*) > 0
