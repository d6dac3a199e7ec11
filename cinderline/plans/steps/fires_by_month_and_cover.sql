-- Facts and fires per month and land cover.
SELECT mes, tipo_cobertura, count(*) AS facts, sum(ocorrencia_foco)::BIGINT AS fires FROM load_fact_table GROUP BY ALL
