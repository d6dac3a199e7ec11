-- The weather rows that lose no value when cast to the stored types, and whose name fits.
WITH typed AS (
    SELECT clima_id, regiao,
           TRY_CAST(COLUMNS(['latitude', 'longitude'])::VARCHAR AS DECIMAL(8, 4)),
           TRY_CAST(COLUMNS(['temperatura_c', 'umidade_relativa', 'velocidade_vento_kmh'])::VARCHAR AS DECIMAL(5, 1)),
           TRY_CAST(precipitacao_mm::VARCHAR AS DECIMAL(6, 1)) AS precipitacao_mm,
           fonte, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS coletado_em
    FROM curate_weather
)
SELECT t.*
FROM typed t JOIN curate_weather w USING (clima_id)
WHERE coalesce(strlen(w.regiao), 0) <= 40
  AND list_count([t.latitude, t.longitude]) = list_count([w.latitude, w.longitude])
  AND list_count([t.temperatura_c, t.umidade_relativa, t.velocidade_vento_kmh, t.precipitacao_mm])
    = list_count([w.temperatura_c, w.umidade_relativa, w.velocidade_vento_kmh, w.precipitacao_mm])
