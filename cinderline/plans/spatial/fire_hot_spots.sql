-- The Getis-Ord statistic of each quarter-degree cell's fire rate.
WITH cells AS (
    SELECT floor(latitude * 4)::INTEGER AS cell_y, floor(longitude * 4)::INTEGER AS cell_x,
           avg(ocorrencia_foco) AS fire_rate
    FROM mapped_observations
    WHERE ocorrencia_foco IN (0, 1)
    GROUP BY ALL
), whole AS (
    SELECT *, count(*) OVER () AS n, avg(fire_rate) OVER () AS m,
           if(count(DISTINCT fire_rate) OVER () > 1, stddev_pop(fire_rate) OVER (), NULL) AS s
    FROM cells
), around AS (
    SELECT a.*, count(*) AS w, sum(b.fire_rate) AS t
    FROM whole a
    JOIN cells b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
    GROUP BY ALL
)
SELECT cell_y, cell_x, fire_rate, w::INTEGER AS neighbours,
       if(w < n, (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))), NULL) AS z_score
FROM around
