-- The facts, each with the position of its observation.
SELECT src_pos, facts.* EXCLUDE (data_carga) FROM load_fact_table facts JOIN curate_observations USING (foco_id)
