-- The outcome and measures of every logged answer, repeats included.
SELECT p.* EXCLUDE (location_id, requested_at, logged_at)
FROM weather_responses JOIN parse_weather_responses p USING (response_id)
