-- Ten greedy choices, each carrying the list of the bases chosen so far.
WITH RECURSIVE reach AS MATERIALIZED (
    SELECT location_id, src_pos
    FROM (SELECT *, floor(lat * 4) + unnest([-2, -1, 0, 1, 2]) AS y FROM listed_places)
    JOIN mapped_observations ON floor(latitude * 4) = y AND abs(floor(longitude * 4) - floor(lon * 4)) <= 2
    WHERE ocorrencia_foco = 1 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), turns AS (
    SELECT []::BIGINT[] AS bases, 0::BIGINT AS new_fires
    UNION ALL
    (
        SELECT list_append((SELECT bases FROM turns), location_id), count(*)
        FROM reach
        WHERE (SELECT len(bases) FROM turns) < 10
          AND src_pos NOT IN (SELECT src_pos FROM reach WHERE location_id IN (SELECT unnest(bases) FROM turns))
        GROUP BY location_id
        ORDER BY count(*) DESC, location_id
        LIMIT 1
    )
)
SELECT len(bases) AS row_no, bases[-1] AS location_id, new_fires,
       (sum(new_fires) OVER (ORDER BY len(bases)))::BIGINT AS covered_fires
FROM turns
WHERE new_fires > 0
