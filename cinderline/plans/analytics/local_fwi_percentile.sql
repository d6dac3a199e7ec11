-- Each observation's index as a percentile of its latitude band and season.
SELECT src_pos, round(latitude)::INTEGER AS band, if(mes BETWEEN 5 AND 9, 'Estacao seca', 'Estacao umida') AS estacao,
       indice_fwi, count(*) OVER (PARTITION BY band, estacao) AS peers,
       cume_dist() OVER (PARTITION BY band, estacao ORDER BY indice_fwi) AS fwi_percentile,
       fwi_percentile > 0.95 AS unusual
FROM first_copies
WHERE latitude BETWEEN -90 AND 90 AND indice_fwi BETWEEN 0 AND 500
