"""An index of a landed log: the least and greatest offset of each file and topic partition.

A consumer that resumes near the end of the log then opens only the files that hold what it has
not read, and not every file ever landed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.plans.snapshots import read_or_none
from reportflow.sources.records import RECORD_SCHEMA, read_records


def _plain(file: str) -> str:
    """A file's address with one slash after the scheme: Spark writes it in both ways."""
    return re.sub(r"^(\w+):/+", r"\1:/", file)


def index_new_files(spark: SparkSession, log: str, index: str) -> None:
    """Add the files of the folder ``log`` that ``index`` lacks. Only their positions are read."""
    files, known = read_records(spark, log).inputFiles(), read_or_none(spark, index)
    if known is not None:
        held = {_plain(r.file) for r in known.select("file").distinct().collect()}
        files = [f for f in files if _plain(f) not in held]
    if files:
        rows = spark.read.schema(RECORD_SCHEMA).parquet(*files).groupBy(F.col("_metadata.file_path").alias("file"), "topic", F.col("partition").alias("part_id"))
        rows.agg(F.min("offset").alias("least"), F.max("offset").alias("greatest")).coalesce(1).write.mode("append").parquet(index)


def files_to_read(spark: SparkSession, index: str, offsets: DataFrame, topic: str) -> list[str]:
    """The files with messages of ``topic`` at or after ``offsets`` (``topic, part_id, next_offset``).

    A partition without an offset is read from its start.
    """
    ranges = spark.read.parquet(index).where(F.col("topic") == topic)
    start = offsets.where(F.col("topic") == topic).select("part_id", "next_offset")
    open_ = ranges.join(start, "part_id", "left").where(F.col("next_offset").isNull() | (F.col("greatest") >= F.col("next_offset")))
    return sorted(r.file for r in open_.select("file").distinct().collect())


def records_from_offsets(spark: SparkSession, index: str, offsets: DataFrame, topic: str) -> DataFrame:
    """The records of the files that a consumer at ``offsets`` still needs. They also hold earlier
    records, which ``resume_from_offsets`` leaves out."""
    files = files_to_read(spark, index, offsets, topic)
    return spark.read.schema(RECORD_SCHEMA).parquet(*files) if files else spark.createDataFrame([], RECORD_SCHEMA)
