-- The fire rate by humidity band against length of drought, for each land cover.
WITH banded AS (
    SELECT tipo_cobertura, least(floor(umidade_relativa)::INTEGER // 10 * 10, 90) AS humidity_from,
           if(dias_sem_chuva <= 10, ocorrencia_foco, NULL) AS brief,
           if(dias_sem_chuva BETWEEN 11 AND 20, ocorrencia_foco, NULL) AS middling,
           if(dias_sem_chuva > 20, ocorrencia_foco, NULL) AS lasting
    FROM load_fact_table
    WHERE umidade_relativa BETWEEN 0 AND 100 AND dias_sem_chuva >= 0
)
SELECT tipo_cobertura, humidity_from, count(*) AS facts,
       round(1000 * sum(brief) / count(brief)) / 10 AS rate_0_10,
       round(1000 * sum(middling) / count(middling)) / 10 AS rate_11_20,
       round(1000 * sum(lasting) / count(lasting)) / 10 AS rate_over_20
FROM banded
GROUP BY ALL
