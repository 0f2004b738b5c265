-- Current stored position per consumer node: the highest version, its data read as an offset.
WITH n AS (
  SELECT regexp_extract(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 1) AS group_id,
         regexp_extract(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 2) AS topic,
         TRY_CAST(regexp_extract(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 3) AS INTEGER) AS part_id,
         regexp_replace(data, '^\s+|\s+$', '', 'g') AS d, version, CAST(mtime AS TIMESTAMP) AS mtime
  FROM offset_nodes
  WHERE regexp_matches(zk_path, '^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$')
  QUALIFY row_number() OVER (PARTITION BY zk_path ORDER BY version DESC) = 1)
SELECT group_id, topic, part_id,
       CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS next_offset,
       coalesce(regexp_full_match(d, '[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL, false) AS valid,
       version, mtime
FROM n
