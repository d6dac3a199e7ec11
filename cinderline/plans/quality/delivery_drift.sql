-- The largest gap between each delivery's distribution and the table's, tried at every value of the table.
WITH cells AS (
    SELECT delivery_id, measure, if(isfinite(reading), reading, NULL) AS value
    FROM observations UNPIVOT INCLUDE NULLS (reading FOR measure IN (temperatura_c, umidade_relativa, ndvi, indice_fwi))
), sizes AS (
    SELECT delivery_id, measure, count(value) AS present, count(*) - count(value) AS missing FROM cells GROUP BY ALL
), overall AS (
    SELECT DISTINCT measure, value, cume_dist() OVER (PARTITION BY measure ORDER BY value) AS share
    FROM cells
    WHERE value IS NOT NULL
), gaps AS (
    SELECT delivery_id, measure,
           abs(share - sum(coalesce(n, 0)) OVER (PARTITION BY delivery_id, measure ORDER BY value) / present) AS gap
    FROM sizes
    JOIN overall USING (measure)
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (delivery_id, measure, value)
    WHERE present > 0
)
SELECT sizes.*, max(gap) AS drift FROM sizes LEFT JOIN gaps USING (delivery_id, measure) GROUP BY ALL
