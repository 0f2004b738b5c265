"""One ingest batch: store reports, announce status, quarantine rejects, audit ranges, commit.

The same writer runs as the body of the streaming ingest (``foreachBatch``) and once for a
backfill. Every output of batch ``n`` of stream ``s`` goes to its own folder
``<table>/stream_id=s/batch_id=n`` and is replaced when the batch reruns, so a batch that
failed after any write can run again and leave exactly one copy of each row. Offsets are
written last, only after every other output of the batch succeeded.

Tables under ``root``:

* ``reports`` – per batch, the last cell written per (row_key, family, qualifier), with position;
* ``status``  – one status event per stored message;
* ``rejects`` – rejected messages with their reason;
* ``ranges``  – offset range per topic partition delivered by the batch;
* ``offsets`` – next offset per partition after the batch, for the group and topic of the run only;
* ``seen``    – the offsets the stream has read, as ranges (see ``seen_offsets``);
* ``seed``    – the stored offsets a stream started from, saved once per stream;
* ``parsed``  – the parsed batch, only for writers that stage it (see ``BatchWriter``).

Several groups can share one root: each commits its own offsets and starts from them.

``current_reports`` merges the report folders with the store exported before the run. Run
``compaction.compact_tables`` now and then, so that it needn't read every batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.operators.audits import offset_ranges
from reportflow.operators.cells import CELL_COLUMNS, STATUS_COLUMNS, report_cells, status_events
from reportflow.operators.envelope import REJECT_COLUMNS, parse_messages, rejected_messages, valid_messages
from reportflow.operators.latest import CELL_KEY, latest_by, upsert_reports
from reportflow.plans.compaction import written_cells, written_offsets
from reportflow.plans.offset_store import OFFSET_COLUMNS, commit_after
from reportflow.plans.seen_offsets import SEEN_COLUMNS, nothing_seen, ranges_to_check, unseen, with_positions
from reportflow.plans.snapshots import read_or_none, write_and_read, write_table
from reportflow.session import prepare_session
from reportflow.sources.offsets import resume_from_offsets
from reportflow.sources.records import POSITION, decode_messages

TABLES = ["reports", "status", "rejects", "ranges", "offsets"]


class IngestTables:
    """Folder layout of the ingest outputs under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def batch_path(self, name: str, stream_id: str, batch_id: int) -> str:
        return f"{self.root}/{name}/stream_id={stream_id}/batch_id={batch_id}"

    def seed_path(self, stream_id: str) -> str:
        return f"{self.root}/seed/stream_id={stream_id}"

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        return read_or_none(spark, f"{self.root}/{name}")


def stream_id_of(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark keeps in a checkpoint: it lasts exactly as long as the checkpoint."""
    line = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(line)["id"]


class BatchWriter:
    """Writes one batch of raw records to the ingest tables.

    Copies of a position, in the batch or in earlier batches of the stream, are left out.

    ``seed`` is the stored offsets to start from (``group_id, topic, part_id, next_offset``).
    ``commit="until"`` records the offset after the last processed message; ``"from"``
    records the batch's first offset, so each restart replays every partition's last batch.
    ``after_write(table, batch_id)`` is called after each write; an exception raised there
    fails the batch at that point (used to check recovery).

    ``transform`` binds decoded messages to the envelope (default ``parse_messages``); a
    replacement must add the same columns. ``sink(valid, batch_id)`` is an extra output for the
    valid messages of a batch; it runs after the status write and before the offset commit, so
    its failure fails the batch and the batch reruns.

    Every output reads the parsed batch. By default it is cached for the batch, which suits
    trigger-sized batches. ``stage_parsed=True`` writes it once as a table under ``root``
    instead and reads that back, for batches as large as the whole log (a backfill): the
    outputs then do not depend on executor-local cache blocks or on recomputing the parse.
    """

    def __init__(
        self,
        tables: IngestTables,
        group: str,
        topic: str,
        family: str = "cf",
        seed: DataFrame | None = None,
        commit: str = "until",
        stream_id: str | Callable[[], str] = "batch",
        after_write: Callable[[str, int], None] | None = None,
        transform: Callable[[DataFrame], DataFrame] = parse_messages,
        sink: Callable[[DataFrame, int], None] | None = None,
        stage_parsed: bool = False,
    ):
        self.tables = tables
        self.group = group
        self.topic = topic
        self.family = family
        self.seed = seed
        self.commit = commit
        self._stream_id = stream_id
        self.after_write = after_write
        self.transform = transform
        self.sink = sink
        self.stage_parsed = stage_parsed

    def stream_id(self) -> str:
        if callable(self._stream_id):
            self._stream_id = self._stream_id()
        return self._stream_id

    def seed_offsets(self, spark: SparkSession) -> DataFrame:
        """The seed, snapshotted once per stream so a rerun batch sees the same start."""
        path = self.tables.seed_path(self.stream_id())
        saved = read_or_none(spark, path)
        if saved is None:
            seed = self.seed
            if seed is None:
                seed = spark.createDataFrame([], "group_id string, topic string, part_id int, next_offset bigint")
            write_table(seed.select(*OFFSET_COLUMNS), path)
            saved = spark.read.parquet(path)
        return saved.select(*OFFSET_COLUMNS)

    def before(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """What the batch before this one wrote to ``offsets`` or ``seen``."""
        return None if batch_id == 0 else read_or_none(spark, self.tables.batch_path(name, self.stream_id(), batch_id - 1))

    def new_messages(self, messages: DataFrame, seen: DataFrame) -> DataFrame:
        """The messages at positions that no earlier batch read. The ranges to compare with are
        written first: the planner then knows their size, and no join is needed where there are none."""
        spark = messages.sparkSession
        checked = write_and_read(spark, ranges_to_check(seen, messages.select(*POSITION)), "seen_ranges")
        return messages if checked.isEmpty() else unseen(messages, checked)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        write_table(df, self.tables.batch_path(name, self.stream_id(), batch_id))
        if self.after_write is not None:
            self.after_write(name, batch_id)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        prepare_session(spark)
        seed = self.seed_offsets(spark)
        # The seed is a small file written by this writer: its size statistics let the planner
        # broadcast it without a separate counting job.
        msgs = resume_from_offsets(decode_messages(records), seed, self.topic)
        seen = self.before(spark, "seen", batch_id)
        if seen is not None:
            msgs = self.new_messages(msgs, seen)
        # Both sinks and the audits read the batch: keep the parsed batch instead of
        # reading and parsing the source once per output.
        parsed = msgs.transform(self.transform)
        if self.sink is None:
            # Only rejects are written with their text; that of valid messages need not be kept.
            text = F.when(F.col("reject_reason").isNotNull(), F.col("msg_value"))
            parsed = parsed.withColumn("msg_value", text).drop("msg_key")
        if self.stage_parsed:
            path = self.tables.batch_path("parsed", self.stream_id(), batch_id)
            write_table(parsed, path)
            parsed = spark.read.schema(parsed.schema).parquet(path)
        else:
            parsed = parsed.persist()
        try:
            valid = valid_messages(parsed)
            cells = latest_by(report_cells(valid, self.family), CELL_KEY, ["report", "ts", "topic", "part_id", "msg_offset"])
            self._write(cells.select(*CELL_COLUMNS), "reports", batch_id)
            # Copies within the batch are equal, so they are removed from the narrow outputs.
            self._write(status_events(valid).select(*STATUS_COLUMNS).distinct(), "status", batch_id)
            if self.sink is not None:
                self.sink(valid.dropDuplicates(POSITION), batch_id)
            self._write(rejected_messages(parsed).select(*REJECT_COLUMNS).distinct(), "rejects", batch_id)
            positions = parsed.select(*POSITION).distinct()
            ranges = offset_ranges(positions)
            self._write(ranges, "ranges", batch_id)
            read = with_positions(nothing_seen(spark) if seen is None else seen, positions)
            self._write(read.select(*SEEN_COLUMNS), "seen", batch_id)
            last = self.before(spark, "offsets", batch_id)
            committed = commit_after(seed if last is None else last, ranges, self.group, self.topic, self.commit)
            self._write(committed.withColumn("committed_at", F.current_timestamp()), "offsets", batch_id)
        finally:
            parsed.unpersist()


def current_reports(spark: SparkSession, tables: IngestTables, store: DataFrame | None) -> DataFrame:
    """The report table after all written batches: the batch cells merged into the store."""
    cells = written_cells(spark, tables.root)
    if cells is None:
        cells = spark.createDataFrame([], "row_key string, family string, qualifier string, report string, ts timestamp, topic string, part_id int, msg_offset bigint")
    return upsert_reports(cells.select(*CELL_COLUMNS), store)


def committed_offsets(spark: SparkSession, tables: IngestTables) -> DataFrame | None:
    """The last committed offset per group, topic and partition; None before the first commit.

    The newest stamp wins, so a new stream of a group carries on where its last one stopped.
    """
    offsets = written_offsets(spark, tables.root)
    return None if offsets is None else offsets.select(*OFFSET_COLUMNS)
