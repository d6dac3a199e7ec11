-- Each observation's land cover in its standard spelling.
SELECT src_pos,
       nullif(lower(regexp_replace(tipo_cobertura, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS tipo_cobertura
FROM file_values
