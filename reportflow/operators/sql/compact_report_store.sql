-- One current version per store cell, with its number of versions.
SELECT row_key, family, qualifier, arg_max(value, ts) AS value, CAST(max(ts) AS TIMESTAMP) AS ts, count(*) AS n_versions
FROM report_store
GROUP BY row_key, family, qualifier
