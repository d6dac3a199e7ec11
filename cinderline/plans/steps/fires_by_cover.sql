-- The number of fires per land cover.
SELECT tipo_cobertura, sum(ocorrencia_foco)::BIGINT AS fires FROM load_fact_table GROUP BY ALL
