-- Gaps, non-numbers, and the number, extremes and mode of the finite values of each numeric column.
-- A row without a position counts for nothing, and names every column even if the table is empty.
WITH cells AS (
    SELECT src_pos, column_name, value
    FROM (SELECT * FROM file_values UNION ALL BY NAME SELECT NULL AS src_pos)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, tipo_cobertura))))
), commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE isfinite(value)
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(src_pos) FILTER (value IS NULL) AS "nulls", count(*) FILTER (isnan(value)) AS nans,
       count(*) FILTER (isinf(value)) AS infinite, count(*) FILTER (isfinite(value)) AS finite,
       count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
       top_value, coalesce(top_count, 0) AS top_count
FROM cells LEFT JOIN commonest USING (column_name)
GROUP BY ALL
