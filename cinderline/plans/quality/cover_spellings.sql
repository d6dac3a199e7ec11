-- Each raw spelling of a land cover and the standard label it folds into.
SELECT o.tipo_cobertura AS spelling, s.tipo_cobertura AS cover, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cover) AS share, coalesce(strlen(cover), 0) <= 20 AS fits
FROM observations o JOIN standard_covers s USING (src_pos)
WHERE spelling IS NOT NULL
GROUP BY spelling, cover
