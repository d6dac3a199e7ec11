-- Every logged answer as the live or fallback row that it would give.
SELECT * EXCLUDE (outcome), if(outcome = 'ok', 'open-meteo', 'fallback') AS fonte FROM parsed_answers
