-- The curated observations that fit the fact table, in its types.
SELECT c.src_pos, f.* EXCLUDE (foco_id, data_carga) FROM load_fact_table f JOIN curate_observations c USING (foco_id)
