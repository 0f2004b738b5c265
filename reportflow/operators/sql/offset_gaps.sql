-- Holes between consecutive distinct offsets of each topic partition.
WITH d AS (SELECT DISTINCT topic, "partition" AS part_id, "offset" AS o FROM credit_records),
     p AS (SELECT topic, part_id, lag(o) OVER (PARTITION BY topic, part_id ORDER BY o) AS a, o AS b FROM d)
SELECT topic, part_id, a + 1 AS gap_from, b AS gap_until, b - a - 1 AS n_missing
FROM p
WHERE b - a > 1
