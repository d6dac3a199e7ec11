-- The season of each observation's raw month.
SELECT src_pos, mes, CASE WHEN mes BETWEEN 5 AND 9 THEN 'Estacao seca' ELSE 'Estacao umida' END AS estacao
FROM values_without_nan
