-- The null and repeated values of the four candidate keys.
WITH candidates AS (
    SELECT 'observations.src_pos' AS candidate, src_pos AS key_value FROM observations
    UNION ALL SELECT 'observation_fixes.fix_id', fix_id FROM observation_fixes
    UNION ALL SELECT 'observation_fixes.src_pos', src_pos FROM observation_fixes
    UNION ALL SELECT 'weather_responses.response_id', response_id FROM weather_responses
)
SELECT *, if(key_value IS NULL, 'null', 'repeated') AS problem, count(*) AS occurrences
FROM candidates
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
