-- Each distinct observation in the first load that holds it, with gaps filled by the medians of load 1.
WITH loads AS (
    SELECT src_pos, if(received_at > max(received_at) OVER () - INTERVAL 168 HOUR, 2, 1) AS load_no FROM observations
), copies AS (
    SELECT *, min(src_pos) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (src_pos)))) AS first_pos FROM values_without_nan
), kept AS (
    SELECT *
    FROM copies JOIN loads USING (src_pos)
    WHERE first_pos IN (SELECT src_pos FROM screened_observations WHERE reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY first_pos ORDER BY load_no, src_pos) = 1
), filled AS (
    SELECT row_number() OVER (ORDER BY load_no, src_pos) AS foco_id, src_pos, load_no, trunc(mes)::INTEGER AS mes,
           coalesce(velocidade_vento_kmh, median(velocidade_vento_kmh) FILTER (load_no = 1) OVER ())
               AS velocidade_vento_kmh,
           coalesce(ndvi, median(ndvi) FILTER (load_no = 1) OVER ()) AS ndvi,
           coalesce(indice_fwi, median(indice_fwi) FILTER (load_no = 1) OVER ()) AS indice_fwi,
           covers.tipo_cobertura
    FROM kept JOIN standard_covers covers USING (src_pos)
)
SELECT *, CASE WHEN indice_fwi < 12 THEN 'baixo' WHEN indice_fwi < 18 THEN 'moderado' WHEN indice_fwi < 24 THEN 'alto'
               ELSE 'critico' END AS risco_classe
FROM filled
