-- Each land cover's share of the facts.
SELECT tipo_cobertura, count(*) AS row_count, round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS share_pct
FROM load_fact_table
GROUP BY tipo_cobertura
