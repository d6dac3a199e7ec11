-- The number of facts per month and risk class.
SELECT mes, risco_classe, count(*) AS row_count FROM load_fact_table GROUP BY ALL
