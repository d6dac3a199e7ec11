-- Each latitude band's ten worst facts in critical conditions.
SELECT round(latitude)::INTEGER AS band,
       row_number() OVER (PARTITION BY band ORDER BY indice_fwi DESC NULLS FIRST, foco_id) AS row_no,
       foco_id, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, tipo_cobertura,
       indice_fwi::DOUBLE AS indice_fwi, count(*) OVER (PARTITION BY band) AS critical_in_band
FROM load_fact_table
WHERE latitude IS NOT NULL AND risco_classe = 'critico' AND umidade_relativa < 30 AND dias_sem_chuva > 20
QUALIFY row_no <= 10
