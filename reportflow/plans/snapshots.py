"""Writing tables: new snapshot folders under the checkpoint root, read back for the caller."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reportflow.session import work_dir


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where none was written yet. A table that is there but
    cannot be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing what ``path`` held. A rerun leaves the same table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder named after ``name`` and return the table read back."""
    path = work_dir(spark, name)
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def write_store_snapshot(spark: SparkSession, merged: DataFrame, name: str = "reports") -> DataFrame:
    """Save a merged report store as a new snapshot, so later reads stop paying for history."""
    return write_and_read(spark, merged, name)
