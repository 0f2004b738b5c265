"""The ingest as a Structured Streaming query.

Source -> topic filter -> ``foreachBatch(BatchWriter)``. Each trigger:

1. reads new record files (or Kafka offsets) from the source;
2. skips what lies before the stored offsets the stream started from;
3. drops positions already read, across batches and restarts (kept as ranges of offsets);
4. writes reports, status, rejects and offset ranges for the batch, then commits offsets.

Restarting with the same checkpoint reruns an interrupted batch with the same input; its
outputs replace themselves, so nothing is written twice and nothing is skipped. A new
checkpoint starts from the offsets its group committed last, and from the stored consumer positions
for partitions without a commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reportflow.plans.ingest_batch import BatchWriter, IngestTables, committed_offsets, stream_id_of
from reportflow.plans.offset_store import known_offsets
from reportflow.session import prepare_session
from reportflow.sources.records import stream_records

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) rather
    than on the JVM heap: the set of seen positions grows with the log."""
    prepare_session(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)
    # Commit only the changes of each batch instead of a full state snapshot.
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, "false") != "true":
        spark.conf.set(changelog, "true")


def start_ingest(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    checkpoint: str,
    group: str,
    topic: str,
    family: str = "cf",
    stored: DataFrame | None = None,
    commit: str = "until",
    trigger: dict | None = None,
    after_write: Callable[[str, int], None] | None = None,
    query_name: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest over a streaming DataFrame of raw records.

    ``stored`` holds stored consumer positions (``group_id, topic, part_id, next_offset``);
    a new checkpoint starts there where the group has committed no offset under ``root`` yet.
    ``trigger`` defaults to a 10-second processing-time trigger. ``transform`` and ``sink``
    replace the envelope binding and add an output per batch (see ``BatchWriter``).
    """
    prepare_streaming(spark)
    tables = IngestTables(root)
    seed = committed_offsets(spark, tables)
    if stored is not None:
        seed = known_offsets(seed, stored)
    if seed is not None:
        seed = seed.where((F.col("group_id") == group) & (F.col("topic") == topic))
    writer = BatchWriter(
        tables,
        group,
        topic,
        family,
        seed=seed,
        commit=commit,
        stream_id=lambda: stream_id_of(spark, checkpoint),
        after_write=after_write,
        sink=sink,
        **({"transform": transform} if transform is not None else {}),
    )
    stream = records.where(F.col("topic") == topic).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if query_name:
        stream = stream.queryName(query_name)
    return stream.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def run_ingest_files(
    spark: SparkSession,
    records_path: str,
    root: str,
    checkpoint: str,
    group: str,
    topic: str,
    family: str = "cf",
    stored: DataFrame | None = None,
    commit: str = "until",
    max_files_per_trigger: int | None = None,
    after_write: Callable[[str, int], None] | None = None,
) -> None:
    """Ingest every record file available now, then stop (backfill and catch-up runs)."""
    records = stream_records(spark, records_path, max_files_per_trigger)
    query = start_ingest(
        spark, records, root, checkpoint, group, topic, family, stored, commit, {"availableNow": True}, after_write
    )
    query.awaitTermination()
