-- The data lines that the extract does not return, by file and reason.
SELECT d.file_id,
       CASE WHEN NOT accepted THEN 'bad_header' WHEN NOT d.quotes_closed THEN 'unclosed_quote'
            WHEN len(d.fields) > len(h.fields) THEN 'too_many_fields' ELSE 'not_a_number' END AS reason,
       count(*) AS lines, min(d.src_pos) AS first_pos, arg_min(raw.line, d.src_pos) AS example
FROM line_fields d
JOIN line_fields h USING (file_id)
JOIN check_file_headers USING (file_id)
JOIN observation_lines raw ON raw.src_pos = d.src_pos
WHERE h.is_header AND NOT d.is_header AND d.src_pos NOT IN (SELECT src_pos FROM extract_observation_files)
GROUP BY ALL
