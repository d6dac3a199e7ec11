-- Facts and fires per latitude band and season.
SELECT round(latitude)::INTEGER AS band,
       CASE WHEN mes BETWEEN 5 AND 9 THEN 'Estacao seca' ELSE 'Estacao umida' END AS estacao,
       count(*) AS facts, sum(ocorrencia_foco)::BIGINT AS fires
FROM load_fact_table
GROUP BY ALL
