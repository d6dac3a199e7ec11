-- The places with dry air, ranked by how often their latitude band has burned in dry air.
WITH places AS (
    SELECT clima_id, regiao, round(w.latitude)::INTEGER AS band, w.umidade_relativa::DOUBLE AS umidade_relativa,
           count(foco_id) AS dry_facts, round(1000 * sum(ocorrencia_foco) / count(foco_id)) / 10 AS fire_rate_pct
    FROM load_weather_table w
    LEFT JOIN load_fact_table f ON round(w.latitude) = round(f.latitude) AND f.umidade_relativa < 30
    WHERE w.latitude IS NOT NULL AND w.umidade_relativa < 30
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY fire_rate_pct DESC NULLS LAST, umidade_relativa, clima_id) AS row_no, * FROM places
