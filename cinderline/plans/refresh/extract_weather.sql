-- Current weather, or a fallback row, for every listed place.
SELECT * EXCLUDE (clima_id, outcome) FROM curate_weather
