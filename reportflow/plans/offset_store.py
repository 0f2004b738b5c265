"""The committed-offsets table: next offset to read per group, topic and partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.plans.snapshots import read_or_none

OFFSET_COLUMNS = ["group_id", "topic", "part_id", "next_offset"]


def commit_after(stored: DataFrame, ranges: DataFrame, group: str, topic: str, commit: str = "until") -> DataFrame:
    """Offsets after processing ``ranges`` (per partition ``from_offset``/``until_offset``).

    ``commit="until"`` records the next offset after the last processed message.
    ``commit="from"`` records the first processed offset instead, so that a restart replays
    each partition's last batch. Partitions without processed messages keep their stored value.
    """
    done = ranges.where(F.col("topic") == topic).select(
        "part_id", F.col("until_offset" if commit == "until" else "from_offset").alias("_done")
    )
    prev = stored.where((F.col("group_id") == group) & (F.col("topic") == topic)).select("part_id", F.col("next_offset").alias("_prev"))
    merged = prev.join(done, "part_id", "full_outer")
    if commit == "until":
        nxt = F.when(F.col("_done").isNull(), F.col("_prev")).otherwise(F.greatest(F.col("_done"), F.coalesce(F.col("_prev"), F.col("_done"))))
    else:
        nxt = F.coalesce(F.col("_done"), F.col("_prev"))
    return merged.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "part_id", nxt.alias("next_offset"))


def known_offsets(committed: DataFrame | None, stored: DataFrame) -> DataFrame:
    """The committed offset of each group, topic and partition, and the stored one where there is
    no commit."""
    stored = stored.select(*OFFSET_COLUMNS)
    if committed is None:
        return stored
    committed = committed.select(*OFFSET_COLUMNS[:3], F.col("next_offset").alias("_committed"))
    both = stored.join(committed, OFFSET_COLUMNS[:3], "full_outer")
    return both.select(*OFFSET_COLUMNS[:3], F.coalesce("_committed", "next_offset").alias("next_offset"))


def write_offsets(offsets: DataFrame, path: str) -> None:
    """Add a commit, stamped with its time. Give only the offsets of the group and topic that
    were processed: others may have moved on since they were read."""
    offsets.select(*OFFSET_COLUMNS, F.current_timestamp().alias("committed_at")).write.mode("append").parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    """The last committed offset per group, topic and partition; None before the first commit."""
    commits = read_or_none(spark, path)
    if commits is None:
        return None
    newest = commits.groupBy("group_id", "topic", "part_id").agg(F.max_by(F.struct("next_offset"), "committed_at").alias("_c"))
    return newest.select("group_id", "topic", "part_id", "_c.next_offset")
