"""reportflow: ingest of JSON credit-report envelopes on Spark DataFrames and Structured Streaming.

Producers send one JSON envelope per report to a partitioned message log. The ingest decodes
each record, binds it to the envelope, sets bad messages aside with a reason, keeps the latest
report per hashed business key, announces a status event per stored message and records the
next offset per partition so that a run can be audited and resumed.

Layout:

* ``sources``   – readers for the captured log, stored consumer positions, broker watermarks and
  the exported report store.
* ``functions`` – column expressions: UTF-8 repair, composite keys, digests, lenient JSON objects,
  payload serialization and flattening.
* ``operators`` – DataFrame -> DataFrame transforms (parse, cells, latest-per-key, audits, profiles).
* ``plans``     – batch jobs that write tables (backfill, landing, store snapshots).
* ``streaming`` – Structured Streaming jobs (the ingest itself, deduplication, windows, sessions).
* ``jobs``      – one function per named query, taking ``(spark, data_dir)``.
"""

from reportflow.session import prepare_session, work_dir

__all__ = ["prepare_session", "work_dir"]
