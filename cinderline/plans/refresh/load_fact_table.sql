-- The facts: the rounded observations that fit, in the stored types.
SELECT foco_id, mes, temperatura_c::DECIMAL(5, 1) AS temperatura_c, umidade_relativa::DECIMAL(5, 1) AS umidade_relativa,
       velocidade_vento_kmh::DECIMAL(5, 1) AS velocidade_vento_kmh, precipitacao_mm::DECIMAL(6, 1) AS precipitacao_mm,
       dias_sem_chuva, ndvi::DECIMAL(5, 3) AS ndvi, indice_fwi::DECIMAL(6, 1) AS indice_fwi,
       latitude::DECIMAL(8, 4) AS latitude, longitude::DECIMAL(8, 4) AS longitude, altitude_m::INTEGER AS altitude_m,
       tipo_cobertura, ocorrencia_foco, risco_classe, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS data_carga
FROM rounded_observations
WHERE reason IS NULL
