-- The request for each place on the globe that fell back, and its failures since its last good lookup.
WITH lookups AS (
    SELECT *, bool_and(outcome <> 'ok') OVER (PARTITION BY location_id ORDER BY requested_at DESC, response_id DESC)
              AS in_last_run
    FROM parse_weather_responses
), places AS (
    SELECT location_id,
           if(COLUMNS(['latitude', 'longitude'])::VARCHAR LIKE '%e%',
              rtrim(COLUMNS(['latitude', 'longitude'])::VARCHAR::DECIMAL(38, 34)::VARCHAR, '0'),
              COLUMNS(['latitude', 'longitude'])::VARCHAR)
    FROM extract_weather
    WHERE fonte = 'fallback' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT location_id,
       'https://weather.example/v1/forecast?latitude=' || latitude || '&longitude=' || longitude
           || '&current=temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation' AS url,
       max(requested_at) FILTER (outcome = 'ok') AS last_ok_at, count(*) FILTER (in_last_run) AS failures_since
FROM places LEFT JOIN lookups USING (location_id)
GROUP BY ALL
