-- All facts of the top risk class in dry air and a long drought.
SELECT * REPLACE (
    temperatura_c::DOUBLE AS temperatura_c, umidade_relativa::DOUBLE AS umidade_relativa,
    velocidade_vento_kmh::DOUBLE AS velocidade_vento_kmh, precipitacao_mm::DOUBLE AS precipitacao_mm,
    ndvi::DOUBLE AS ndvi, indice_fwi::DOUBLE AS indice_fwi, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
)
FROM typed_facts
WHERE risco_classe = 'critico' AND umidade_relativa < 30 AND dias_sem_chuva > 20
