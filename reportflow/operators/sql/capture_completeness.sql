-- Captured offset range per partition against the partition's last polled watermarks.
WITH log AS (SELECT topic, "partition" AS part_id, min("offset") AS log_from, max("offset") + 1 AS log_until
             FROM credit_records GROUP BY topic, "partition"),
     m AS (SELECT topic, "partition" AS part_id, low_offset, high_offset FROM partition_marks
           QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, high_offset DESC) = 1)
SELECT coalesce(log.topic, m.topic) AS topic, coalesce(log.part_id, m.part_id) AS part_id,
       log_from, log_until, low_offset, high_offset,
       CASE WHEN log_from IS NULL OR low_offset IS NULL THEN NULL ELSE greatest(log_from - low_offset, 0) END AS missing_head,
       CASE WHEN log_until IS NULL OR high_offset IS NULL THEN NULL ELSE greatest(high_offset - log_until, 0) END AS missing_tail
FROM log FULL OUTER JOIN m ON log.topic = m.topic AND log.part_id = m.part_id
