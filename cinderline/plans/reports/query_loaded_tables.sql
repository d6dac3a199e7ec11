-- Which latitude bands have history, current weather, or both.
SELECT round(latitude)::INTEGER AS band, count(foco_id) AS facts, coalesce(sum(ocorrencia_foco), 0)::BIGINT AS fires,
       count(clima_id) AS places, count(*) FILTER (fonte <> 'fallback') AS live_places,
       (min(umidade_relativa) FILTER (clima_id IS NOT NULL))::DOUBLE AS lowest_humidity
FROM (SELECT * FROM load_fact_table UNION ALL BY NAME SELECT * FROM load_weather_table)
WHERE latitude IS NOT NULL
GROUP BY ALL
