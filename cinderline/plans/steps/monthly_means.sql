-- Each month's mean temperature, dry days and index.
SELECT mes,
       round(10 * sum(temperatura_c) / count(temperatura_c)) / 10 AS mean_temperatura_c,
       round(10 * sum(dias_sem_chuva) / count(dias_sem_chuva)) / 10 AS mean_dias_sem_chuva,
       round(10 * sum(indice_fwi) / count(indice_fwi)) / 10 AS mean_indice_fwi
FROM load_fact_table
GROUP BY mes
