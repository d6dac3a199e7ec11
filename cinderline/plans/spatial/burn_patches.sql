-- Each burning cell takes the lowest id of its neighbours until none changes.
WITH RECURSIVE cells AS (
    SELECT floor(latitude * 64)::INTEGER AS cell_y, floor(longitude * 64)::INTEGER AS cell_x, count(*) AS fires,
           min(src_pos) AS id
    FROM mapped_observations
    WHERE ocorrencia_foco = 1
    GROUP BY ALL
), touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM (SELECT *, cell_y + unnest([-1, 0, 1]) AS beside FROM cells) a
    JOIN cells b ON b.cell_y = a.beside AND abs(a.cell_x - b.cell_x) <= 1
), patches(id, patch_id) USING KEY (id) AS (
    SELECT id, id FROM cells
    UNION ALL
    SELECT t.other, min(p.patch_id)
    FROM patches p JOIN touching t ON t.id = p.id JOIN recurring.patches known ON known.id = t.other
    WHERE p.patch_id < known.patch_id
    GROUP BY t.other
)
SELECT cell_y, cell_x, fires, patch_id, count(*) OVER (PARTITION BY patch_id) AS patch_cells,
       (sum(fires) OVER (PARTITION BY patch_id))::BIGINT AS patch_fires
FROM cells JOIN patches USING (id)
