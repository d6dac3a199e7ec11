-- The cells' mean index, grown five times into the empty cells beside them.
WITH RECURSIVE surface(cell_y, cell_x, round_no, fwi) USING KEY (cell_y, cell_x) AS (
    SELECT floor(latitude * 16)::INTEGER, floor(longitude * 16)::INTEGER, 0, avg(indice_fwi)
    FROM mapped_observations
    WHERE indice_fwi BETWEEN 0 AND 500
    GROUP BY 1, 2
    UNION ALL
    SELECT y, x, max(ring.round_no) + 1, avg(ring.fwi)
    FROM (
        SELECT round_no, fwi, cell_y + unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS y,
               cell_x + unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS x
        FROM surface
        WHERE round_no < 5
    ) ring
    ANTI JOIN recurring.surface known ON known.cell_y = y AND known.cell_x = x
    GROUP BY y, x
)
SELECT * FROM surface
