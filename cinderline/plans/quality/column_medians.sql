-- The median of each numeric column over the raw values of the observations that curation keeps.
-- A row without a position counts for nothing, and names every column even if no observation is kept.
SELECT column_name, count(value) AS present, count(src_pos) - count(value) AS missing, median(value) AS median_value
FROM (SELECT * FROM screened_observations WHERE reason IS NULL UNION ALL BY NAME SELECT NULL AS src_pos)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, tipo_cobertura, reason))))
GROUP BY column_name
