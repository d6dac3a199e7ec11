-- The lines that are not blank, split into fields. A file's first such line is its header.
WITH filled AS (
    SELECT *, src_pos = min(src_pos) OVER (PARTITION BY file_id) AS is_header
    FROM observation_lines
    WHERE NOT regexp_full_match(line, ' *')
), terminated AS (
    SELECT *, if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line) || ',' AS record FROM filled
)
SELECT src_pos, file_id, is_header,
       regexp_full_match(record, '(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),)*') AS quotes_closed,
       [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field)
        FOR field IN regexp_extract_all(record, '(?s)("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|".*|),', 1)] AS fields
FROM terminated
