-- Each place's calendar from its first reading to its last, with the days since it last rained.
WITH seen AS (
    SELECT location_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day, bool_or(precipitacao_mm > 0) AS wet
    FROM parse_weather_responses
    WHERE precipitacao_mm IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT location_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM seen
    GROUP BY location_id
), spells AS (
    SELECT location_id, day, wet IS NOT NULL AS observed, coalesce(wet, false) AS rained,
           count(*) FILTER (wet) OVER (PARTITION BY location_id ORDER BY day) AS spell
    FROM calendar LEFT JOIN seen USING (location_id, day)
)
SELECT * EXCLUDE (spell),
       (count(*) FILTER (NOT rained) OVER (PARTITION BY location_id, spell ORDER BY day))::INTEGER AS dias_sem_chuva,
       dias_sem_chuva > 20 AS long_drought
FROM spells
