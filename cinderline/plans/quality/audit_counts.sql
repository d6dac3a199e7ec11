-- The rows that a refresh reads, drops at each step, keeps per risk class and loads.
SELECT * FROM (VALUES
    ('read', (SELECT count(*) FROM observations)),
    ('repeated', (SELECT count(*) FROM rejected_observations WHERE reason = 'repeated')),
    ('incomplete', (SELECT count(*) FROM rejected_observations WHERE reason = 'incomplete')),
    ('quarantined', (SELECT count(*) FROM rejected_observations WHERE reason IN ('missing_integer', 'huge_number'))),
    ('curated', (SELECT count(*) FROM curate_observations)),
    ('baixo', (SELECT count(*) FROM curate_observations WHERE risco_classe = 'baixo')),
    ('moderado', (SELECT count(*) FROM curate_observations WHERE risco_classe = 'moderado')),
    ('alto', (SELECT count(*) FROM curate_observations WHERE risco_classe = 'alto')),
    ('critico', (SELECT count(*) FROM curate_observations WHERE risco_classe = 'critico')),
    ('rejected', (SELECT count(reason) FROM rounded_observations)),
    ('loaded', (SELECT count(*) FROM load_fact_table)),
    ('weather_read', (SELECT count(*) FROM extract_weather)),
    ('weather_fallback', (SELECT count(*) FROM extract_weather WHERE fonte = 'fallback')),
    ('weather_loaded', (SELECT count(*) FROM load_weather_table))
) AS counts(metric, row_count)
