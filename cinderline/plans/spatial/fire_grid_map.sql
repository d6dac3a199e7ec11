-- Observations, fires and sites per cell at four zoom levels.
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, count(*) AS row_count,
       count(*) FILTER (ocorrencia_foco = 1) AS fires, count(DISTINCT (latitude, longitude)) AS sites,
       avg(ocorrencia_foco) AS fire_rate, max(indice_fwi) FILTER (isfinite(indice_fwi)) AS max_fwi
FROM (SELECT *, unnest([1, 4, 16, 64]) AS cells_per_degree FROM mapped_observations WHERE ocorrencia_foco IN (0, 1))
GROUP BY ALL
