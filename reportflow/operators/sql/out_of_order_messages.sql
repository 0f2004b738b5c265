-- Positions stamped earlier than the latest time among smaller offsets of their partition.
WITH d AS (SELECT DISTINCT topic, "partition" AS part_id, "offset" AS msg_offset, CAST("timestamp" AS TIMESTAMP) AS ts
           FROM credit_records),
     p AS (SELECT *, max(ts) OVER (PARTITION BY topic, part_id ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
           FROM d)
SELECT topic, part_id, msg_offset, ts, prior_max_ts, epoch_us(prior_max_ts) - epoch_us(ts) AS delay_us
FROM p
WHERE ts < prior_max_ts
