-- A JSON stage changes no weather value.
SELECT * FROM curate_weather
