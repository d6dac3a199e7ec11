-- The rows of each delivery whose first copy came in another, counted by that other delivery.
WITH copies AS (
    SELECT src_pos, min(src_pos) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (src_pos)))) AS first_pos
    FROM values_without_nan
), sized AS (
    SELECT src_pos, delivery_id, count(*) OVER (PARTITION BY delivery_id) AS delivery_rows FROM observations
)
SELECT later.delivery_id, origin.delivery_id AS first_delivery_id, count(*) AS repeated_rows, later.delivery_rows,
       count(*) / later.delivery_rows AS share
FROM copies JOIN sized later USING (src_pos) JOIN sized origin ON origin.src_pos = first_pos
WHERE later.delivery_id <> origin.delivery_id
GROUP BY later.delivery_id, origin.delivery_id, later.delivery_rows
