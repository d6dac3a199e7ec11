-- A table that has been reset is as empty as one just created.
SELECT * REPLACE (if(moment = 'created', 'reset', moment) AS moment)
FROM recreate_and_load_tables
WHERE moment IN ('created', 'loaded')
