-- The observations with null in place of NaN.
-- NaN is found by its text: Parquet statistics omit it, and DuckDB would conclude from them that isnan is never true.
SELECT src_pos,
       if(COLUMNS(* EXCLUDE (src_pos, tipo_cobertura, ocorrencia_foco))::VARCHAR LIKE '%nan', NULL,
          COLUMNS(* EXCLUDE (src_pos, tipo_cobertura, ocorrencia_foco))),
       tipo_cobertura,
       if(ocorrencia_foco::VARCHAR LIKE '%nan', NULL, ocorrencia_foco) AS ocorrencia_foco
FROM file_values
