-- The observations with null for NaN, for empty text and for missing-value tokens.
SELECT * REPLACE (
    CASE WHEN tipo_cobertura NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
        'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN tipo_cobertura END AS tipo_cobertura
)
FROM values_without_nan
