-- Lag of every consumer group behind every partition's last polled end offset.
WITH nodes AS (
  SELECT regexp_extract(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 1) AS group_id,
         regexp_extract(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 2) AS topic,
         TRY_CAST(regexp_extract(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 3) AS INTEGER) AS part_id,
         regexp_replace(data, '^\s+|\s+$', '', 'g') AS d
  FROM offset_nodes
  WHERE regexp_matches(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$')
  QUALIFY row_number() OVER (PARTITION BY zk_path ORDER BY version DESC) = 1),
stored AS (SELECT group_id, topic, part_id,
                  CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS next_offset
           FROM nodes),
groups AS (SELECT DISTINCT group_id FROM nodes),
ends AS (SELECT topic, "partition" AS part_id, low_offset, high_offset FROM partition_marks
         QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY observed_at DESC, high_offset DESC) = 1)
SELECT g.group_id, e.topic, e.part_id, s.next_offset, e.low_offset, e.high_offset,
       e.high_offset - coalesce(s.next_offset, e.low_offset) AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN stored s ON s.group_id = g.group_id AND s.topic = e.topic AND s.part_id = e.part_id
