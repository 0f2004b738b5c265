-- Offset range per topic partition: first offset, next offset after the last, distinct offsets.
SELECT topic, "partition" AS part_id, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS n_messages
FROM credit_records
GROUP BY topic, "partition"
