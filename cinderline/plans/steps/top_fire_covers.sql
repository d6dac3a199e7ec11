-- The five land covers with the most fires.
SELECT row_number() OVER (ORDER BY fires DESC, tipo_cobertura NULLS LAST) AS row_no, *
FROM fires_by_cover
QUALIFY row_no <= 5
