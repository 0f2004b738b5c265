"""Audits of the captured log and of stored positions.

Several audits need an order within a topic partition (gaps between offsets, the latest time
before an offset). A topic partition can hold a large share of the log, so these run in two
levels: offsets are cut into fixed ranges ("buckets") processed in parallel, and a small
per-bucket summary carries what crosses bucket borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.functions.timecols import micros_between
from reportflow.sources.marks import latest_marks
from reportflow.sources.offsets import node_parts, parse_offset_text

PART = ["topic", "part_id"]
POSITION = ["topic", "part_id", "msg_offset"]
# Offsets per bucket for the two-level audits; one bucket is one window partition.
DEFAULT_BUCKET = 1 << 20


def positions(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct positions of raw records, with optional extra columns equal across copies."""
    cols = [
        F.col("topic"),
        F.col("partition").alias("part_id"),
        F.col("offset").alias("msg_offset"),
        *[F.col(c) for c in (extra or [])],
    ]
    return records.select(*cols).distinct()


def offset_ranges(pos: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per topic partition (and extra keys such as a batch id): first offset, next offset after
    the last (half-open), and the number of distinct offsets."""
    group = [*(keys or []), *PART]
    return pos.groupBy(*group).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Positions captured two or more times, with their number of copies."""
    counted = records.groupBy(F.col("topic"), F.col("partition").alias("part_id"), F.col("offset").alias("msg_offset")).agg(
        F.count(F.lit(1)).alias("n_copies")
    )
    return counted.where(F.col("n_copies") >= 2)


def _bucketed(pos: DataFrame, bucket: int) -> DataFrame:
    return pos.withColumn("_b", F.floor(F.col("msg_offset") / F.lit(bucket)))


def offset_gaps(pos: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Holes between consecutive distinct offsets of each topic partition (half-open ranges)."""
    b = _bucketed(pos.select(*POSITION), bucket)
    inner_w = Window.partitionBy(*PART, "_b").orderBy("msg_offset")
    inner = b.select(*PART, F.lag("msg_offset").over(inner_w).alias("a"), F.col("msg_offset").alias("b"))
    # Across bucket borders: last offset of one non-empty bucket to first of the next.
    ends = b.groupBy(*PART, "_b").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    border_w = Window.partitionBy(*PART).orderBy("_b")
    border = ends.select(*PART, F.lag("hi").over(border_w).alias("a"), F.col("lo").alias("b"))
    pairs = inner.unionByName(border).where(F.col("a").isNotNull() & (F.col("b") - F.col("a") > 1))
    return pairs.select(
        *PART,
        (F.col("a") + 1).alias("gap_from"),
        F.col("b").alias("gap_until"),
        (F.col("b") - F.col("a") - 1).alias("n_missing"),
    )


def out_of_order_messages(pos_ts: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Positions stamped earlier than some position with a smaller offset in the same partition.

    ``prior_max_ts`` is the greatest timestamp among smaller offsets: the running maximum inside
    the bucket, combined with the maximum over all earlier buckets from a per-bucket summary.
    """
    b = _bucketed(pos_ts.select(*POSITION, "ts"), bucket)
    inner_w = Window.partitionBy(*PART, "_b").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_inner", F.max("ts").over(inner_w))
    summary = b.groupBy(*PART, "_b").agg(F.max("ts").alias("_bmax"))
    before_w = Window.partitionBy(*PART).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*PART, "_b", F.max("_bmax").over(before_w).alias("_outer"))
    joined = b.join(summary, [*PART, "_b"], "left")
    prior = F.greatest(F.col("_inner"), F.col("_outer"))
    late = joined.withColumn("prior_max_ts", prior).where(F.col("ts") < F.col("prior_max_ts"))
    return late.select(*POSITION, "ts", "prior_max_ts", micros_between(F.col("prior_max_ts"), F.col("ts")).alias("delay_us"))


def capture_completeness(pos: DataFrame, marks: DataFrame) -> DataFrame:
    """Does the captured log cover each partition from its retained start to its end offset?"""
    log = pos.groupBy(*PART).agg(F.min("msg_offset").alias("log_from"), (F.max("msg_offset") + 1).alias("log_until"))
    joined = log.join(latest_marks(marks), PART, "full_outer")
    return joined.select(
        *PART,
        "log_from",
        "log_until",
        "low_offset",
        "high_offset",
        # Spark's greatest skips nulls; a missing side must give null, not 0.
        F.when(F.col("log_from").isNotNull() & F.col("low_offset").isNotNull(), F.greatest(F.col("log_from") - F.col("low_offset"), F.lit(0))).alias("missing_head"),
        F.when(F.col("log_until").isNotNull() & F.col("high_offset").isNotNull(), F.greatest(F.col("high_offset") - F.col("log_until"), F.lit(0))).alias("missing_tail"),
    )


def consumer_lag(offsets: DataFrame, groups: DataFrame, marks: DataFrame) -> DataFrame:
    """How far each group trails each partition's end offset.

    ``groups`` has one row per consumer group (``group_id``); every group is paired with every
    partition that has watermarks, which is the result's own size. A missing or invalid stored offset counts from the
    partition's retained start.
    """
    ends = latest_marks(marks)
    pairs = ends.crossJoin(groups.select("group_id"))
    stored = offsets.select("group_id", "topic", "part_id", "next_offset")
    joined = pairs.join(stored, ["group_id", *PART], "left")
    lag = F.col("high_offset") - F.coalesce(F.col("next_offset"), F.col("low_offset"))
    return joined.select("group_id", *PART, "next_offset", "low_offset", "high_offset", lag.alias("lag"))


def offset_node_audit(nodes: DataFrame, marks: DataFrame) -> DataFrame:
    """Stored positions that are unreadable, outside the retained log, or moved backwards.

    The first problem that applies is reported: ``unreadable``, ``below_retention``,
    ``beyond_end``, ``rewound`` (below the nearest lower version with readable data).
    Partitions without watermarks skip the range checks.
    """
    parts = node_parts(nodes).withColumn("_value", parse_offset_text(F.col("data")))
    prev_w = Window.partitionBy("zk_path").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_prev", F.last("_value", ignorenulls=True).over(prev_w))
    bounds = marks.groupBy("topic", F.col("partition").alias("part_id")).agg(
        F.min("low_offset").alias("_low"), F.max("high_offset").alias("_high")
    )
    joined = parts.join(bounds, ["topic", "part_id"], "left")
    issue = (
        F.when(F.col("_value").isNull(), F.lit("unreadable"))
        .when(F.col("_low").isNotNull() & (F.col("_value") < F.col("_low")), F.lit("below_retention"))
        .when(F.col("_high").isNotNull() & (F.col("_value") > F.col("_high")), F.lit("beyond_end"))
        .when(F.col("_prev").isNotNull() & (F.col("_value") < F.col("_prev")), F.lit("rewound"))
    )
    out = joined.select("zk_path", "version", "data", issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())


def record_decode_audit(records: DataFrame) -> DataFrame:
    """Key or value bytes that are not clean UTF-8 text, per distinct position and field.

    ``invalid_utf8`` if not well-formed; else ``byte_order_mark`` if they start with EF BB BF;
    else ``empty`` for zero bytes. Null bytes are not an issue.
    """
    pos = records.select(
        F.col("topic"), F.col("partition").alias("part_id"), F.col("offset").alias("msg_offset"), "key", "value"
    ).distinct()
    fields = F.array(
        F.struct(F.lit("key").alias("field"), F.col("key").alias("raw")),
        F.struct(F.lit("value").alias("field"), F.col("value").alias("raw")),
    )
    exploded = pos.select(*POSITION, F.inline(fields)).where(F.col("raw").isNotNull())
    raw = F.col("raw")
    issue = (
        F.when(~F.is_valid_utf8(raw.cast("string")), F.lit("invalid_utf8"))
        .when(F.hex(F.substring(raw, 1, 3)) == "EFBBBF", F.lit("byte_order_mark"))
        .when(F.octet_length(raw) == 0, F.lit("empty"))
    )
    out = exploded.select(*POSITION, "field", issue.alias("issue"), F.octet_length(raw).cast("int").alias("n_bytes"))
    return out.where(F.col("issue").isNotNull())
