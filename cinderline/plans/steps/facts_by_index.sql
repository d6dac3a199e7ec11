-- All facts, from the highest index down.
SELECT src_pos, indice_fwi::DOUBLE AS indice_fwi, risco_classe
FROM typed_facts
ORDER BY indice_fwi DESC NULLS FIRST, src_pos
