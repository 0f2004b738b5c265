-- Positions captured more than once, with their number of copies.
SELECT topic, "partition" AS part_id, "offset" AS msg_offset, count(*) AS n_copies
FROM credit_records
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
