"""Landing the captured log as files, for jobs that stream or replay it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.plans.snapshots import write_and_read
from reportflow.sources.records import read_records


def slice_cuts(records: DataFrame, n_slices: int) -> DataFrame:
    """Per topic partition, the first offsets of slices 1 to ``n_slices - 1`` (``cuts``), for equal
    spans of offsets between its first and last record."""
    ends = records.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), (F.max("offset") - F.min("offset") + 1).alias("_n"))
    cuts = [F.expr(f"_lo + ({i} * _n + {n_slices - 1}) div {n_slices}") for i in range(1, n_slices)]
    return ends.select("topic", "partition", F.array(*cuts).cast("array<bigint>").alias("cuts"))


def log_slice(records: DataFrame, cuts: DataFrame, n_slices: int, i: int) -> DataFrame:
    """Records of slice ``i`` (0 is the oldest), in the order of each partition's offsets.

    Records without an offset go with the first. The least and greatest offset of the slice over
    all partitions are literals, so Parquet row groups outside them are skipped at the scan."""
    low, high = F.get("cuts", F.lit(i - 1)), F.get("cuts", F.lit(i))
    least, most = cuts.agg(F.min(low), F.max(high)).first()
    offset = F.col("offset")
    of_partition = records["topic"].eqNullSafe(cuts["topic"]) & records["partition"].eqNullSafe(cuts["partition"])
    if i > 0:
        records = records.where(offset >= F.lit(least))
    if i < n_slices - 1:
        records = records.where(offset.isNull() | (offset < F.lit(most)))
    after = F.lit(True) if i == 0 else offset >= low
    before = F.lit(True) if i == n_slices - 1 else offset.isNull() | (offset < high)
    return records.join(cuts, of_partition).where(after & before).select(*[records[c] for c in records.columns])


def land_in_slices(spark: SparkSession, records_path: str, out: str, n_slices: int) -> Iterator[int]:
    """Append the captured records to ``out`` in ``n_slices`` slices of each partition, oldest
    first, yielding each slice number once it is written.

    The caller runs its stream (available-now) at each step, so every slice arrives as one
    trigger, in the order of the log, however the records are stamped. Each slice is written by
    as many tasks as its scan has; no slice passes through one task.
    """
    records = read_records(spark, records_path)
    cuts = write_and_read(spark, slice_cuts(records, n_slices), "slice_cuts")
    for i in range(n_slices):
        log_slice(records, cuts, n_slices, i).write.mode("append").parquet(out)
        yield i


def latest_offsets(records: DataFrame, group: str, topic: str) -> DataFrame:
    """The end of the log per partition of ``topic``: where a consumer starting now begins."""
    ends = records.where(F.col("topic") == topic).groupBy(F.col("partition").alias("part_id")).agg((F.max("offset") + 1).alias("next_offset"))
    return ends.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "part_id", "next_offset")
