-- The curated observations rounded by their shortest decimal form, with the reason why one does not fit, if any.
WITH rounded AS (
    SELECT * REPLACE (
        temperatura_c::VARCHAR::DECIMAL(18, 1) AS temperatura_c,
        umidade_relativa::VARCHAR::DECIMAL(18, 1) AS umidade_relativa,
        velocidade_vento_kmh::VARCHAR::DECIMAL(18, 1) AS velocidade_vento_kmh,
        precipitacao_mm::VARCHAR::DECIMAL(18, 1) AS precipitacao_mm,
        ndvi::VARCHAR::DECIMAL(18, 3) AS ndvi,
        indice_fwi::VARCHAR::DECIMAL(18, 1) AS indice_fwi,
        latitude::VARCHAR::DECIMAL(18, 4) AS latitude,
        longitude::VARCHAR::DECIMAL(18, 4) AS longitude,
        altitude_m::VARCHAR::DECIMAL(18, 0) AS altitude_m
    )
    FROM curate_observations
)
SELECT *,
       CASE WHEN abs(ocorrencia_foco) >= 10 OR greatest(abs(mes), abs(ndvi)) >= 100
                 OR greatest(abs(temperatura_c), abs(umidade_relativa), abs(velocidade_vento_kmh)) >= 10000
                 OR greatest(abs(dias_sem_chuva), abs(latitude), abs(longitude)) >= 10000
                 OR greatest(abs(precipitacao_mm), abs(indice_fwi)) >= 100000 OR abs(altitude_m) >= 1000000
            THEN 'overflow'
            WHEN strlen(tipo_cobertura) > 20 THEN 'text_too_long' END AS reason
FROM rounded
