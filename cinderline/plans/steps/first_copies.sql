-- The first of each set of equal observations.
SELECT min(src_pos) AS src_pos, * EXCLUDE (src_pos) FROM values_without_nan GROUP BY ALL
