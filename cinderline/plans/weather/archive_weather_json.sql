-- What the archive must hold for each day.
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS records,
       count(*) FILTER (logged_at > requested_at + INTERVAL 1 HOUR) AS late_records,
       count(*) FILTER (outcome = 'ok') AS ok_records,
       sum(4 - list_count([temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm]))::BIGINT
           AS null_fields,
       max(temperatura_c) AS max_temperature
FROM parse_weather_responses
GROUP BY ALL
