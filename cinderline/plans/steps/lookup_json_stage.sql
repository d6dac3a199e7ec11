-- A JSON stage changes no value of a lookup.
SELECT * FROM parse_weather_responses
