-- Facts and fires by stored risk class and by the class that the index's quartiles would give.
WITH cut AS (
    SELECT risco_classe, ocorrencia_foco, indice_fwi::DOUBLE AS fwi, quantile_cont(fwi, 0.25) OVER () AS cut_1,
           quantile_cont(fwi, 0.5) OVER () AS cut_2, quantile_cont(fwi, 0.75) OVER () AS cut_3
    FROM load_fact_table
    WHERE indice_fwi IS NOT NULL
)
SELECT risco_classe,
       CASE WHEN fwi < cut_1 - 1e-9 THEN 'baixo' WHEN fwi < cut_2 - 1e-9 THEN 'moderado'
            WHEN fwi < cut_3 - 1e-9 THEN 'alto' ELSE 'critico' END AS new_class,
       count(*) AS facts, sum(ocorrencia_foco)::BIGINT AS fires, cut_1, cut_2, cut_3
FROM cut
GROUP BY ALL
