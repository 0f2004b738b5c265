-- Messages and captured value bytes per topic partition and UTC minute, each position once.
WITH d AS (SELECT DISTINCT topic, "partition" AS part_id, "offset", CAST("timestamp" AS TIMESTAMP) AS ts,
                  octet_length(value) AS n_value_bytes
           FROM credit_records)
SELECT topic, part_id, date_trunc('minute', ts) AS minute, count(*) AS n_messages,
       coalesce(sum(n_value_bytes), 0) AS n_bytes
FROM d
GROUP BY topic, part_id, date_trunc('minute', ts)
