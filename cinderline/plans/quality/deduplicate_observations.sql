-- The first of each set of equal observations, with its copies and deliveries.
SELECT min(src_pos) AS src_pos, count(*) AS copies, count(DISTINCT delivery_id) AS deliveries, v.* EXCLUDE (src_pos)
FROM values_without_nan v JOIN observations USING (src_pos)
GROUP BY ALL
