-- The readings of each latitude band in the 24-hour windows that start every six hours.
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, requested_at AT TIME ZONE 'UTC') - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM parse_weather_responses JOIN listed_places USING (location_id)
    WHERE outcome = 'ok' AND lat BETWEEN -90 AND 90
)
SELECT round(lat)::INTEGER AS band, opens AT TIME ZONE 'UTC' AS window_start, count(*) AS readings,
       count(*) FILTER (umidade_relativa < 30) AS dry_readings, max(temperatura_c) AS max_temperature,
       min(umidade_relativa) AS min_humidity
FROM placed
GROUP BY ALL
