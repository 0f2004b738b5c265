-- The two newest versions of every store cell.
SELECT row_key, family, qualifier, CAST(ts AS TIMESTAMP) AS ts, value, CAST(rn AS INTEGER) AS version_rank
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM report_store)
WHERE rn <= 2
