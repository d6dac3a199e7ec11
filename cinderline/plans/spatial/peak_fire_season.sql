-- The five consecutive months with the most fires in each one-degree cell.
SELECT floor(latitude)::INTEGER AS cell_y, floor(longitude)::INTEGER AS cell_x, count(*) AS fires, first_month,
       count(*) FILTER ((mes - first_month + 12) % 12 < 5) AS peak_fires,
       count(*) FILTER (mes BETWEEN 5 AND 9) AS dry_season_fires
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS first_month FROM mapped_observations)
WHERE ocorrencia_foco = 1 AND mes IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
GROUP BY cell_y, cell_x, first_month
QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY peak_fires DESC, first_month) = 1
