"""Compaction of the ingest's batches, so that reads don't pay for every batch ever written.

A compaction merges the batches that have committed their offsets into one snapshot, with one
row per report cell and one per committed partition, and then records which batches it holds.
Readers take the newest recorded snapshot and the batches after it. A snapshot that was not recorded, because the job stopped, is ignored.
Batch folders stay in place: readers that started earlier may still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.operators.cells import CELL_COLUMNS
from reportflow.operators.latest import upsert_reports
from reportflow.plans.offset_store import OFFSET_COLUMNS
from reportflow.plans.snapshots import read_or_none


def _up_to(last: dict[str, int]) -> Column:
    """Whether a batch is among the first of its stream, up to ``last`` (one entry per checkpoint
    that the ingest ever ran with). Only folder names are compared, so no other batch is read."""
    held = F.lit(False)
    for stream_id, batch_id in last.items():
        held = held | ((F.col("stream_id") == stream_id) & (F.col("batch_id") <= batch_id))
    return held


def _newest_snapshot(spark: SparkSession, root: str) -> tuple[str | None, dict[str, int]]:
    """The folder of the newest recorded snapshot, and the last batch of each stream that it holds."""
    records = read_or_none(spark, f"{root}/compactions")
    if records is None:
        return None, {}
    name = records.agg(F.max(F.struct("compacted_at", "snapshot")).alias("newest")).first().newest.snapshot
    held = {r.stream_id: r.batch_id for r in records.where(F.col("snapshot") == name).collect()}
    return f"{root}/snapshots/{name}", held


def _written(spark: SparkSession, root: str, name: str, columns: list[str], last: dict[str, int] | None) -> DataFrame | None:
    """The rows of one table: those of the newest snapshot and of all batches after it, or of
    those up to ``last``. None where no batch was written yet."""
    batches = read_or_none(spark, f"{root}/{name}")
    if batches is None:
        return None
    snapshot, held = _newest_snapshot(spark, root)
    batches = batches.where(~_up_to(held))
    if last is not None:
        batches = batches.where(_up_to(last))
    rows = batches.select(*columns)
    return rows if snapshot is None else spark.read.parquet(f"{snapshot}/{name}").select(*columns).unionByName(rows)


def written_cells(spark: SparkSession, root: str, last: dict[str, int] | None = None) -> DataFrame | None:
    """The cells that make up the current reports."""
    return _written(spark, root, "reports", CELL_COLUMNS, last)


def written_offsets(spark: SparkSession, root: str, last: dict[str, int] | None = None) -> DataFrame | None:
    """The last commit per group, topic and partition."""
    commits = _written(spark, root, "offsets", [*OFFSET_COLUMNS, "committed_at"], last)
    if commits is None:
        return None
    newest = commits.groupBy("group_id", "topic", "part_id").agg(F.max(F.struct("committed_at", "next_offset")).alias("_c"))
    return newest.select("group_id", "topic", "part_id", "_c.next_offset", "_c.committed_at")


def compact_tables(spark: SparkSession, root: str) -> bool:
    """Merge the last snapshot and all batches committed since into a new snapshot.

    Returns whether there was anything new to merge. May run beside the ingest: a batch without
    committed offsets is left for the next compaction, and one that reruns after its commit writes
    the same rows again. Stopped midway, it leaves readers what they had.
    """
    commits = read_or_none(spark, f"{root}/offsets")
    if commits is None:
        return False
    last = {r.stream_id: r.n for r in commits.groupBy("stream_id").agg(F.max("batch_id").alias("n")).collect()}
    if last == _newest_snapshot(spark, root)[1]:
        return False
    name = uuid.uuid4().hex
    upsert_reports(written_cells(spark, root, last), None).write.parquet(f"{root}/snapshots/{name}/reports")
    written_offsets(spark, root, last).write.parquet(f"{root}/snapshots/{name}/offsets")
    record = spark.createDataFrame(list(last.items()), "stream_id string, batch_id bigint")
    record.select("*", F.lit(name).alias("snapshot"), F.current_timestamp().alias("compacted_at")).coalesce(1).write.mode("append").parquet(f"{root}/compactions")
    return True
