"""Streaming jobs with continuously updated results.

Each job writes what a trigger changed into its own folder ``<root>/<table>/batch_id=<n>``,
replaced if the batch reruns, so a failure never leaves a second copy. The current reports are a
view over those folders: for each key, the row from the newest batch. Windows and sessions are
written once, when they close, with those still open kept apart.

Windowed counts use an event-time watermark of 12 hours: a message stamped more than 12 hours
behind the newest message seen before it may be dropped; all others count. Replayed copies of
a position are removed within the same watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportflow.functions.keys import composite_key, row_key
from reportflow.operators.cells import report_cells
from reportflow.operators.envelope import REJECT_COLUMNS, VALID_COLUMNS, parse_messages, rejected_messages, valid_messages
from reportflow.operators.latest import write_order
from reportflow.plans.snapshots import read_or_none, write_table
from reportflow.session import prepare_session
from reportflow.sources.records import POSITION, decode_messages
from reportflow.streaming.ingest import prepare_streaming

LATENESS = "12 hours"
LATENESS_MICROS = 12 * 3600 * 1_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _run(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update", trigger: dict | None = None) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def _batch_writer(root: str, table: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_table(df, f"{root}/{table}/batch_id={batch_id}")

    return write


def newest_per_key(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current rows of an update log: for each key, the row written by the newest batch."""
    log = read_or_none(spark, path)
    if log is None:
        return spark.createDataFrame([], "dummy int").select(*[F.lit(None).alias(c) for c in columns]).limit(0)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col("_r").getField(v).alias(v) for v in values]).select(*columns)


def messages_with_watermark(records: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed messages with a 12-hour event-time watermark, each position once: position, ``ts``
    and ``columns``.

    Copies are removed after parsing, so that only these columns are shuffled and not the texts."""
    parsed = parse_messages(decode_messages(records).withWatermark("ts", LATENESS))
    return parsed.select(*POSITION, "ts", *columns).dropDuplicatesWithinWatermark(POSITION)


def reports_with_watermark(records: DataFrame, columns: list[str]) -> DataFrame:
    """The valid ones among ``messages_with_watermark``."""
    return valid_messages(messages_with_watermark(records, [*columns, "reject_reason"]))


# --- replay removal and quarantine ---------------------------------------------------------


def dedupe_positions(spark: SparkSession, records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Pass each message position downstream exactly once, across restarts.

    The seen positions live in the checkpoint's state store, so a copy arriving days later is
    still recognised. The file sink commits each batch atomically with the checkpoint.
    """
    prepare_streaming(spark)
    msgs = decode_messages(records).dropDuplicates(POSITION)
    query = (
        msgs.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def parse_quarantine(spark: SparkSession, records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Validate the live stream: valid messages to ``valid``, rejects with reason to ``quarantine``."""
    prepare_streaming(spark)
    msgs = decode_messages(records).dropDuplicates(POSITION)

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare_session(batch.sparkSession)
        parsed = parse_messages(batch).persist()
        try:
            write_table(valid_messages(parsed).select(*VALID_COLUMNS), f"{root}/valid/batch_id={batch_id}")
            write_table(rejected_messages(parsed).select(*REJECT_COLUMNS), f"{root}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    _run(msgs, write, checkpoint, mode="append", trigger=trigger)


# --- keyed state ----------------------------------------------------------------------------

LATEST_COLUMNS = ["row_key", "report", "ts", "topic", "part_id", "msg_offset"]


def latest_reports(spark: SparkSession, records: DataFrame, root: str, checkpoint: str, topic: str, trigger: dict | None = None) -> None:
    """Keep the current report per row key as messages stream in.

    The state holds one winner per row key (greatest ``(ts, part_id, msg_offset)``), so a late
    message with a smaller order never replaces a newer report. Each trigger writes the keys it
    changed.
    """
    prepare_streaming(spark)
    msgs = decode_messages(records.where(F.col("topic") == topic))
    cells = report_cells(valid_messages(parse_messages(msgs)))
    state = cells.groupBy("row_key").agg(F.max_by(F.struct("report", "ts", "topic", "part_id", "msg_offset"), write_order()).alias("_w"))
    updates = state.select("row_key", *[F.col("_w").getField(c).alias(c) for c in LATEST_COLUMNS[1:]])
    _run(updates, _batch_writer(root, "updates"), checkpoint, trigger=trigger)


def read_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    return newest_per_key(spark, f"{root}/updates", ["row_key"], LATEST_COLUMNS)


# --- event-time windows ---------------------------------------------------------------------


class WindowWriter:
    """Writes each window's row once, when its window closes, to ``closed``.

    A window is closed when it ended 12 hours before the newest window began: the stream's
    watermark then drops whatever else arrives for it. Windows that are still open are carried
    from batch to batch in ``open``, which holds no more than the last hours of windows.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = read_or_none(spark, f"{self.root}/open/batch_id={batch_id - 1}")
        newest = batch  # holds each key once
        if held is not None:
            rows = batch.withColumn("_at", F.lit(1)).unionByName(held.withColumn("_at", F.lit(0)))
            values = [c for c in batch.columns if c not in self.keys]
            newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_at").alias("_r"))
            newest = newest.select(*self.keys, "_r.*").select(*batch.columns)
        newest = newest.persist()
        try:
            last = newest.agg(F.max(F.unix_micros("window_start"))).first()[0]
            closed = F.lit(False) if last is None else F.unix_micros("window_end") <= F.lit(last - LATENESS_MICROS)
            write_table(newest.where(closed), f"{self.root}/closed/batch_id={batch_id}")
            write_table(newest.where(~F.coalesce(closed, F.lit(False))), f"{self.root}/open/batch_id={batch_id}")
        finally:
            newest.unpersist()


def read_windows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All closed windows, and those still open after the newest batch."""
    closed, opened = read_or_none(spark, f"{root}/closed"), read_or_none(spark, f"{root}/open")
    if closed is None or opened is None:
        return spark.createDataFrame([], schema)
    last = opened.agg(F.max("batch_id")).first()[0]
    return closed.drop("batch_id").unionByName(opened.where(F.col("batch_id") == last).drop("batch_id"))


REJECT_RATES = "topic string, window_start timestamp, window_end timestamp, n_messages bigint, n_rejected bigint"


def reject_rate_windows(spark: SparkSession, records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Messages and rejects per topic in ten-minute event-time windows, each written once it closes."""
    prepare_streaming(spark)
    parsed = messages_with_watermark(records, ["reject_reason"])
    counts = parsed.groupBy("topic", F.window("ts", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected")
    )
    updates = counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages", "n_rejected")
    _run(updates, WindowWriter(root, ["topic", "window_start"]), checkpoint, trigger=trigger)


def read_reject_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    return read_windows(spark, root, REJECT_RATES)


SLICE_MICROS = 10 * 60 * 1_000_000
SLICES_PER_WINDOW = 6
TENANT_SUBJECTS = "tenant_id string, window_start timestamp, window_end timestamp, id_card string, n bigint"
TENANT_COLUMNS = ["tenant_id", "window_start", "window_end", "n_messages", "n_subjects"]


def tenant_hourly_counts(spark: SparkSession, records: DataFrame, root: str, checkpoint: str, topic: str, trigger: dict | None = None) -> None:
    """Stored messages and distinct subjects per tenant in one-hour windows sliding by ten minutes.

    Streaming aggregates cannot count distinct values, so the state is kept per tenant, subject
    and slice of ten minutes, where each message counts once and not in six windows. The
    windows are put together from the slices when they are read.
    """
    prepare_streaming(spark)
    valid = reports_with_watermark(records.where(F.col("topic") == topic), ["tenant_id", "id_card"])
    per_subject = valid.groupBy("tenant_id", F.window("ts", "10 minutes").alias("w"), "id_card").agg(F.count(F.lit(1)).alias("n"))
    updates = per_subject.select(
        "tenant_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id_card", "n"
    )
    _run(updates, WindowWriter(root, ["tenant_id", "window_start", "id_card"]), checkpoint, trigger=trigger)


def hourly_windows(slices: DataFrame) -> DataFrame:
    """Messages and distinct subjects per tenant and one-hour window, from counts per slice.

    A subject counts in the windows that hold one of its slices but not the slice before it, which
    is known without comparing the subjects of a window.
    """
    numbered = slices.select("tenant_id", "id_card", "n", F.floor(F.unix_micros("window_start") / SLICE_MICROS).alias("_slice"))
    before = F.lag("_slice").over(Window.partitionBy("tenant_id", "id_card").orderBy("_slice"))
    spread = numbered.withColumn("_before", before).withColumn("_first", F.explode(F.sequence(F.col("_slice") - (SLICES_PER_WINDOW - 1), "_slice")))
    new = F.col("id_card").isNotNull() & (F.col("_before").isNull() | (F.col("_before") < F.col("_first")))
    counts = spread.groupBy("tenant_id", "_first").agg(F.sum("n").alias("n_messages"), F.count_if(new).alias("n_subjects"))
    start = lambda number: F.timestamp_micros(number * SLICE_MICROS)
    ends = {"window_start": start(F.col("_first")), "window_end": start(F.col("_first") + SLICES_PER_WINDOW)}
    return counts.withColumns(ends).select(*TENANT_COLUMNS)


def read_tenant_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return hourly_windows(read_windows(spark, root, TENANT_SUBJECTS))


# --- sessions -------------------------------------------------------------------------------

SESSION_COLUMNS = ["id_card", "session_start", "session_end", "n_messages", "n_types"]
_FRAGMENT = "id_card string, first_us bigint, last_us bigint, n bigint, types array<string>"


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge session fragments of each subject: a gap of 30 minutes or more starts a new session."""
    w = Window.partitionBy("id_card").orderBy("first_us", "last_us")
    reach = F.max("last_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = fragments.withColumn("_new", F.when(reach.isNull() | (F.col("first_us") - reach >= SESSION_GAP_MICROS), 1).otherwise(0))
    grouped = starts.withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("id_card", "_s").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("n").alias("n"),
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"),
    ).drop("_s")


class SessionWriter:
    """Sessionizes each batch against the open sessions of the previous batch.

    Per batch: events are first reduced to one fragment per subject and 30-minute bucket (two
    events in one bucket are always in one session), a hash aggregate with a map-side step,
    so a very active subject costs one row per bucket. Fragments and the open sessions are
    merged per subject; sessions that the watermark has passed are final and written out, the
    rest stay open for the next batch. All outputs of batch ``n`` live in ``batch_id=n``.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = read_or_none(spark, f"{self.root}/open/batch_id={batch_id - 1}") if batch_id > 0 else None
        prev_clock = read_or_none(spark, f"{self.root}/clock/batch_id={batch_id - 1}") if batch_id > 0 else None
        us = F.unix_micros(F.col("ts"))
        bucket = F.floor(us / F.lit(SESSION_GAP_MICROS))
        fragments = batch.groupBy("id_card", bucket.alias("_b")).agg(
            F.min(us).alias("first_us"), F.max(us).alias("last_us"), F.count(F.lit(1)).alias("n"), F.collect_set("type").alias("types")
        ).drop("_b")
        old_max = prev_clock.select("max_us") if prev_clock is not None else spark.createDataFrame([], "max_us bigint")
        # The newest event time seen so far: one number, carried from batch to batch.
        max_us = old_max.unionByName(batch.select(us.alias("max_us"))).agg(F.max("max_us")).first()[0]
        write_table(spark.createDataFrame([(max_us,)], "max_us bigint"), f"{self.root}/clock/batch_id={batch_id}")
        if prev is not None:
            fragments = prev.select(*[c.split(" ")[0] for c in _FRAGMENT.split(", ")]).unionByName(fragments)
        merged = _merge_fragments(fragments).persist()
        try:
            horizon = (max_us - LATENESS_MICROS) if max_us is not None else None
            if horizon is None:
                closed = merged.limit(0)
                still_open = merged
            else:
                done = F.col("last_us") + F.lit(SESSION_GAP_MICROS) <= F.lit(horizon)
                closed, still_open = merged.where(done), merged.where(~done)
            write_table(closed, f"{self.root}/closed/batch_id={batch_id}")
            write_table(still_open, f"{self.root}/open/batch_id={batch_id}")
        finally:
            merged.unpersist()


def subject_sessions(spark: SparkSession, records: DataFrame, root: str, checkpoint: str, topic: str, trigger: dict | None = None) -> None:
    """Bursts of report messages per subject, separated by 30 quiet minutes or more."""
    prepare_streaming(spark)
    valid = reports_with_watermark(records.where(F.col("topic") == topic), ["id_card", "type"])
    events = valid.where(F.col("id_card").isNotNull()).select("id_card", "ts", "type")
    _run(events, SessionWriter(root), checkpoint, mode="append", trigger=trigger)


def read_subject_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Closed sessions of all batches plus the sessions still open after the newest batch."""
    closed = spark.read.parquet(f"{root}/closed")
    opened = spark.read.parquet(f"{root}/open")
    last = opened.agg(F.max("batch_id")).first()[0]
    rows = closed.drop("batch_id").unionByName(opened.where(F.col("batch_id") == last).drop("batch_id"))
    return rows.select(
        "id_card",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + F.lit(SESSION_GAP_MICROS)).alias("session_end"),
        F.col("n").alias("n_messages"),
        F.size("types").cast("bigint").alias("n_types"),
    )


# --- deliveries ------------------------------------------------------------------------------


def count_announcements(events: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Count status events per tenant and row key, one table per trigger.

    ``events`` is a stream of status events (``key``, ``value``), each sent once. A trigger that runs
    again replaces its table, so no state is kept between triggers; see ``announced``."""
    member = lambda name: F.get_json_object("value", f"$.{name}")
    named = events.select(member("tenantId").alias("tenant_id"), row_key(composite_key(F.col("key"), member("businessNumber"))).alias("row_key"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.groupBy("tenant_id", "row_key").agg(F.count("*").alias("n_events")), f"{root}/announced/batch_id={batch_id}")

    _run(named, write, checkpoint, "append", trigger)


def announced(spark: SparkSession, root: str) -> DataFrame:
    """Status events so far per tenant and row key."""
    counts = read_or_none(spark, f"{root}/announced")
    if counts is None:
        return spark.createDataFrame([], "tenant_id string, row_key string, n_events bigint")
    return counts.groupBy("tenant_id", "row_key").agg(F.sum("n_events").alias("n_events"))


def deliveries(announcements: DataFrame, reports: DataFrame) -> DataFrame:
    """The newest stored report behind each announcement, per tenant it was announced to.

    ``reports`` are the current ones with ``row_key``, ``report`` and the ``tenant_id`` that wrote them.
    Both tables grow with the keys, so the join shuffles them and never gathers one in memory."""
    current = reports.select("row_key", "report", F.col("tenant_id").alias("_writer"))
    return announcements.join(current.hint("merge"), "row_key").select("tenant_id", "row_key", "report", "n_events", (~F.col("tenant_id").eqNullSafe(F.col("_writer"))).alias("other_tenant"))
