-- The kept observations with integers truncated, text standardised, gaps filled, a risk class and a key.
WITH filled AS (
    SELECT row_number() OVER (ORDER BY src_pos) AS foco_id, src_pos, trunc(mes)::INTEGER AS mes,
           temperatura_c, umidade_relativa,
           coalesce(velocidade_vento_kmh, median(velocidade_vento_kmh) OVER ()) AS velocidade_vento_kmh,
           coalesce(precipitacao_mm, median(precipitacao_mm) OVER ()) AS precipitacao_mm,
           trunc(dias_sem_chuva)::INTEGER AS dias_sem_chuva,
           coalesce(ndvi, median(ndvi) OVER ()) AS ndvi,
           coalesce(indice_fwi, median(indice_fwi) OVER ()) AS indice_fwi,
           coalesce(latitude, median(latitude) OVER ()) AS latitude,
           coalesce(longitude, median(longitude) OVER ()) AS longitude,
           coalesce(altitude_m, median(altitude_m) OVER ()) AS altitude_m,
           covers.tipo_cobertura, trunc(ocorrencia_foco)::INTEGER AS ocorrencia_foco
    FROM screened_observations JOIN standard_covers covers USING (src_pos)
    WHERE reason IS NULL
)
SELECT *, CASE WHEN indice_fwi < 12 THEN 'baixo' WHEN indice_fwi < 18 THEN 'moderado' WHEN indice_fwi < 24 THEN 'alto'
               ELSE 'critico' END AS risco_classe
FROM filled
