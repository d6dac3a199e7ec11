-- Each file's loaded rows, fires and quarantined lines once all files have arrived.
SELECT file_id, count(src_pos) AS loaded, count(*) FILTER (ocorrencia_foco = 1) AS fires,
       data_lines - count(src_pos) AS quarantined
FROM check_file_headers LEFT JOIN extract_observation_files USING (file_id)
WHERE data_lines > 0
GROUP BY file_id, data_lines
