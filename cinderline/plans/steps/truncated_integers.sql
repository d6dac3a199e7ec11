-- Month, dry days and fire flag of the curated observations.
SELECT src_pos, mes, dias_sem_chuva, ocorrencia_foco FROM curate_observations
