-- For each stored place with history, the number, fires and mean index of the facts in its latitude band.
SELECT location_id, w.regiao, round(w.latitude)::INTEGER AS band, count(*) AS facts,
       sum(ocorrencia_foco)::BIGINT AS fires, round(10 * sum(indice_fwi) / count(indice_fwi)) / 10 AS mean_fwi
FROM load_weather_table w
JOIN curate_weather USING (clima_id)
JOIN load_fact_table f ON round(w.latitude) = round(f.latitude)
GROUP BY ALL
