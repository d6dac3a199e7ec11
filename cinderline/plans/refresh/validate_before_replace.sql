-- The violations of each rule, and the fact table after a strict refresh that they may have stopped.
WITH broken AS (
    SELECT reason AS rule, src_pos AS id FROM rejected_observations
    UNION ALL
    SELECT 'malformed_response', location_id FROM curate_weather WHERE outcome = 'malformed'
    UNION ALL
    SELECT 'weather_rejected', location_id FROM curate_weather ANTI JOIN load_weather_table USING (clima_id)
), rules AS (
    SELECT unnest(['missing_integer', 'huge_number', 'overflow', 'text_too_long', 'malformed_response',
                   'weather_rejected']) AS rule
), tally AS (
    SELECT rule, count(id) AS violations, min(id) AS first_id, sum(count(id)) OVER () = 0 AS published,
           (SELECT count(*) FROM load_fact_table) AS fact_rows
    FROM rules LEFT JOIN broken USING (rule)
    GROUP BY rule
)
SELECT *, CASE WHEN fact_rows = 0 THEN NULL WHEN published THEN TIMESTAMPTZ '2025-01-02 00:00:00+00'
               ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS loaded_at
FROM tally
