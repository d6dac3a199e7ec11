-- A breadth-first walk of at most twelve steps through the fire-prone cells, from all sources at once.
WITH RECURSIVE prone AS (
    SELECT floor(latitude * 64)::INTEGER AS cell_y, floor(longitude * 64)::INTEGER AS cell_x,
           bool_or(ocorrencia_foco = 1 AND indice_fwi >= 24) AS is_source
    FROM mapped_observations
    WHERE isfinite(indice_fwi) AND indice_fwi >= 18
    GROUP BY ALL
), walks AS (
    SELECT cell_y, cell_x, 0 AS steps, [cell_y, cell_x] AS source FROM prone WHERE is_source
    UNION ALL
    SELECT p.cell_y, p.cell_x, steps + 1, min(source)
    FROM (SELECT *, cell_y + unnest([-1, 0, 1]) AS beside FROM walks WHERE steps < 12) w
    JOIN prone p ON p.cell_y = w.beside AND abs(p.cell_x - w.cell_x) <= 1
    GROUP BY ALL
)
SELECT cell_y, cell_x, steps, source[1] AS source_y, source[2] AS source_x
FROM prone LEFT JOIN walks USING (cell_y, cell_x)
QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY steps) = 1
