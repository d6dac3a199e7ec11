-- Each place's failed calls, cut wherever more than 25 hours lie between two.
WITH failed AS (
    SELECT *, requested_at - INTERVAL 25 HOUR > lag(requested_at) OVER (PARTITION BY location_id ORDER BY requested_at)
              AS after_pause
    FROM (SELECT DISTINCT * FROM weather_responses)
    WHERE error IS NOT NULL OR http_status IS DISTINCT FROM 200 OR body IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY location_id ORDER BY requested_at) AS outage FROM failed
)
SELECT location_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (error = 'timeout') AS timeouts
FROM numbered
GROUP BY location_id, outage
