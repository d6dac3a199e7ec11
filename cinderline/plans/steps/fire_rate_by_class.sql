-- How often each risk class burns.
SELECT risco_classe, round(1000 * sum(ocorrencia_foco) / count(*)) / 10 AS rate_pct FROM load_fact_table GROUP BY ALL
