-- The ten facts with the most days without rain.
SELECT row_number() OVER (ORDER BY dias_sem_chuva DESC, src_pos) AS row_no, src_pos, dias_sem_chuva, tipo_cobertura
FROM typed_facts
QUALIFY row_no <= 10
