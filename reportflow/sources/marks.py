"""Broker watermarks polled over time, and the report store exported before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK_SCHEMA = "topic string, partition int, low_offset bigint, high_offset bigint, observed_at timestamp"
STORE_SCHEMA = "row_key string, family string, qualifier string, value string, ts timestamp"
CELL = ["row_key", "family", "qualifier"]


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MARK_SCHEMA).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def latest_marks(marks: DataFrame) -> DataFrame:
    """Per topic partition, the poll with the greatest ``observed_at`` (ties: greatest high offset)."""
    latest = marks.groupBy("topic", F.col("partition").alias("part_id")).agg(
        F.max_by(F.struct("low_offset", "high_offset"), F.struct("observed_at", "high_offset")).alias("m")
    )
    return latest.select("topic", "part_id", F.col("m.low_offset").alias("low_offset"), F.col("m.high_offset").alias("high_offset"))
