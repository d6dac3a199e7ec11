-- One row per row of the seven reports, with its label and main measure.
SELECT 'monthly_fires' AS report, row_no, mes::VARCHAR AS label, taxa_foco_pct AS measure FROM monthly_fires
UNION ALL SELECT 'land_cover_stats', row_no, tipo_cobertura, taxa_foco_pct FROM land_cover_stats
UNION ALL SELECT 'season_comparison', row_no, estacao, taxa_foco_pct FROM season_comparison
UNION ALL SELECT 'top_fire_months', row_no, mes::VARCHAR, total_focos FROM top_fire_months
UNION ALL SELECT 'risk_distribution', row_no, risco_classe, registros FROM risk_distribution
UNION ALL SELECT 'critical_observations', row_no, foco_id::VARCHAR, indice_fwi FROM critical_observations
UNION ALL SELECT 'weather_vs_history', row_no, regiao, focos_na_faixa FROM weather_vs_history
