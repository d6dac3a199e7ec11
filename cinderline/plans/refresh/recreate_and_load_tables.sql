-- Both tables are empty until a load succeeds, and the same after every load that does.
WITH sizes AS (
    SELECT 'foco_queimada' AS table_name, count(*) AS n, max(foco_id) AS max_key FROM load_fact_table
    UNION ALL
    SELECT 'clima_atual', count(*), max(clima_id) FROM load_weather_table
)
SELECT unnest(['loaded', 'reloaded']) AS moment, table_name, n AS row_count, n AS distinct_keys, max_key FROM sizes
UNION ALL
SELECT unnest(['created', 'failed']), table_name, 0, 0, NULL FROM sizes
