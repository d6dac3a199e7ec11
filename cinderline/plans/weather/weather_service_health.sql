-- Fallbacks, places hit and the 95th percentile of the delay, hour by hour.
WITH delays AS (
    SELECT *, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           (epoch_us(logged_at) - epoch_us(requested_at)) / 1e6 AS delay,
           100 * count(*) OVER (PARTITION BY hour_start ORDER BY delay) >= 95 * count(*) OVER (PARTITION BY hour_start)
               AS covers_most
    FROM parse_weather_responses
)
SELECT hour_start, count(*) AS lookups, count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'malformed') AS malformed, count(*) FILTER (outcome = 'incomplete') AS incomplete,
       round(1000 * (failed + malformed + incomplete) / lookups) / 10 AS fallback_pct,
       count(DISTINCT location_id) FILTER (outcome <> 'ok') AS places_hit, min(delay) FILTER (covers_most) AS p95_delay
FROM delays
GROUP BY hour_start
