-- The observations after the latest valid fix of each position has been applied.
WITH winners AS (
    SELECT * EXCLUDE (issued_at) FROM observation_fixes
    WHERE src_pos IS NOT NULL AND fix_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY issued_at DESC, fix_id DESC) = 1
)
SELECT src_pos, 'original' AS origin, NULL::BIGINT AS fix_id, v.* EXCLUDE (src_pos)
FROM values_without_nan v ANTI JOIN winners USING (src_pos)
UNION ALL
SELECT src_pos, if(src_pos IN (SELECT src_pos FROM observations), 'updated', 'inserted'), fix_id,
       if(COLUMNS(* EXCLUDE (fix_id, src_pos, fix_kind, tipo_cobertura, ocorrencia_foco))::VARCHAR LIKE '%nan', NULL,
          COLUMNS(* EXCLUDE (fix_id, src_pos, fix_kind, tipo_cobertura, ocorrencia_foco))),
       tipo_cobertura, if(ocorrencia_foco::VARCHAR LIKE '%nan', NULL, ocorrencia_foco)
FROM winners
WHERE fix_kind = 'upsert'
