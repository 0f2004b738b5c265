"""The ingest run once over the whole captured topic, as a batch job."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reportflow.plans.ingest_batch import BatchWriter, IngestTables
from reportflow.sources.records import read_records


def backfill(spark: SparkSession, records_path: str, root: str, group: str, topic: str, family: str = "cf") -> IngestTables:
    """Ingest every distinct position of ``topic`` once, into an empty store under ``root``.

    Writes the same tables as the streaming ingest (reports, status, rejects, ranges, offsets)
    as batch 0 of a stream named ``backfill``; rerunning replaces them. The parsed log is
    written once under ``root`` and every output is derived from that table.
    """
    tables = IngestTables(root)
    records = read_records(spark, records_path).where(F.col("topic") == topic)
    BatchWriter(tables, group, topic, family, seed=None, stream_id="backfill", stage_parsed=True)(records, 0)
    return tables
