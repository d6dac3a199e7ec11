-- Each month's driest air and highest index.
SELECT mes, min(umidade_relativa)::DOUBLE AS min_umidade_relativa, max(indice_fwi)::DOUBLE AS max_indice_fwi
FROM load_fact_table
GROUP BY mes
