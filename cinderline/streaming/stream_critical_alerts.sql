-- Each place and day on which a critical observation arrived for the place's cell.
SELECT DISTINCT location_id, (received_at AT TIME ZONE 'UTC')::DATE AS day, regiao,
       floor(lat * 4)::INTEGER AS cell_y, floor(lon * 4)::INTEGER AS cell_x
FROM values_without_nan
JOIN (SELECT src_pos, received_at FROM observations) USING (src_pos)
JOIN listed_places ON floor(latitude * 4) = floor(lat * 4) AND floor(longitude * 4) = floor(lon * 4)
WHERE indice_fwi >= 24 AND umidade_relativa < 30 AND dias_sem_chuva >= 21
  AND isfinite(indice_fwi) AND isfinite(umidade_relativa) AND isfinite(dias_sem_chuva)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
