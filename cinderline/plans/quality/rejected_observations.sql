-- Each observation that does not reach the fact table, with the first reason that applies.
WITH copies AS (
    SELECT src_pos, min(src_pos) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (src_pos)))) AS first_pos
    FROM values_without_nan
)
SELECT src_pos, delivery_id, if(first_pos < src_pos, 'repeated', coalesce(s.reason, r.reason)) AS reason,
       nullif(first_pos, src_pos) AS kept_src_pos
FROM observations
JOIN copies USING (src_pos)
LEFT JOIN screened_observations s USING (src_pos)
LEFT JOIN rounded_observations r USING (src_pos)
WHERE first_pos < src_pos OR coalesce(s.reason, r.reason) IS NOT NULL
