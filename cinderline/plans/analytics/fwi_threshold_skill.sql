-- The outcome of alerting at each value of the fire weather index.
SELECT DISTINCT indice_fwi AS threshold,
       count(*) FILTER (ocorrencia_foco = 1) OVER alerted AS hits,
       count(*) FILTER (ocorrencia_foco = 0) OVER alerted AS false_alarms,
       count(*) FILTER (ocorrencia_foco = 1) OVER () - hits AS misses,
       count(*) FILTER (ocorrencia_foco = 0) OVER () - false_alarms AS quiet,
       hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(false_alarms + quiet, 0) AS false_alarm_rate,
       hits / (hits + false_alarms) AS alert_precision
FROM first_copies
WHERE ocorrencia_foco IN (0, 1) AND isfinite(indice_fwi)
WINDOW alerted AS (ORDER BY indice_fwi DESC)
