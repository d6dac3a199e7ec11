-- The first copy of each observation, with the reason why curation leaves it out, if there is one.
SELECT * EXCLUDE (numbers),
       CASE WHEN temperatura_c IS NULL OR umidade_relativa IS NULL OR ocorrencia_foco IS NULL THEN 'incomplete'
            WHEN mes IS NULL OR dias_sem_chuva IS NULL THEN 'missing_integer'
            WHEN list_max([abs(number) FOR number IN numbers]) >= 1e9 THEN 'huge_number' END AS reason
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (src_pos, tipo_cobertura))) AS numbers FROM first_copies)
