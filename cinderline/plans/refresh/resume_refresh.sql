-- Each task of a refresh stopped after its transform, the attempt that finishes it, and the size of its output.
SELECT * FROM (VALUES
    ('extract_csv', 1, (SELECT count(*) FROM observations)),
    ('extract_weather', 1, (SELECT count(*) FROM listed_places)),
    ('transform', 1, (SELECT count(*) FROM curate_observations)),
    ('create_tables', 2, 0),
    ('load', 2, (SELECT count(*) FROM load_fact_table) + (SELECT count(*) FROM load_weather_table)),
    ('analyse', 2, (SELECT count(*) FROM report_digest))
) AS tasks(task, attempt, row_count)
