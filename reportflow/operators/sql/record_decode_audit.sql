-- Key or value bytes per distinct position that are not clean UTF-8 text: the first issue found.
WITH p AS (SELECT DISTINCT topic, "partition" AS part_id, "offset" AS msg_offset, "key", "value" FROM credit_records),
     f AS (SELECT topic, part_id, msg_offset, 'key' AS field, "key" AS raw FROM p
           UNION ALL
           SELECT topic, part_id, msg_offset, 'value' AS field, "value" AS raw FROM p)
SELECT topic, part_id, msg_offset, field,
       CASE WHEN try(decode(raw)) IS NULL THEN 'invalid_utf8'
            WHEN hex(raw) LIKE 'EFBBBF%' THEN 'byte_order_mark'
            WHEN octet_length(raw) = 0 THEN 'empty' END AS issue,
       CAST(octet_length(raw) AS INTEGER) AS n_bytes
FROM f
WHERE raw IS NOT NULL
  AND (try(decode(raw)) IS NULL OR hex(raw) LIKE 'EFBBBF%' OR octet_length(raw) = 0)
