"""What one valid message writes: its store cell and its status event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.functions.jsonx import serialize_variant
from reportflow.functions.keys import composite_key, row_key

BUSINESS_KEY = ["id_card", "type", "business_number"]
STATUS_KEY = ["id_card", "type"]
DEFAULT_FAMILY = "cf"
REPORT_QUALIFIER = "report"
# Status of a stored message: always the string "1".
STORED_STATUS = "1"

CELL_COLUMNS = ["row_key", "family", "qualifier", "report", "ts", "topic", "part_id", "msg_offset"]
STATUS_COLUMNS = ["key", "value", "topic", "part_id", "msg_offset"]


def report_cells(valid: DataFrame, family: str = DEFAULT_FAMILY, keep: list[str] | None = None) -> DataFrame:
    """One store cell per valid message: hashed row key, family, qualifier ``report``, report text.

    The row key is the middle of the MD5 of ``id_card|type|business_number`` (null parts as the
    text ``null``), so keys spread evenly over store regions and Spark partitions.
    """
    extra = [c for c in (keep or []) if c not in CELL_COLUMNS]
    return valid.select(
        row_key(composite_key(*BUSINESS_KEY)).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(REPORT_QUALIFIER).alias("qualifier"),
        serialize_variant(F.col("ex_data")).alias("report"),
        "ts",
        "topic",
        "part_id",
        "msg_offset",
        *extra,
    )


def status_value() -> F.Column:
    """Status JSON: businessNumber, status "1", tenantId and type; null members are left out."""
    return F.to_json(
        F.struct(
            F.col("business_number").alias("businessNumber"),
            F.lit(STORED_STATUS).alias("status"),
            F.col("tenant_id").alias("tenantId"),
            F.col("type").alias("type"),
        )
    )


def status_events(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One status event per valid message, keyed by ``id_card|type`` for partitioning."""
    extra = [c for c in (keep or []) if c not in STATUS_COLUMNS]
    return valid.select(
        composite_key(*STATUS_KEY).alias("key"),
        status_value().alias("value"),
        "topic",
        "part_id",
        "msg_offset",
        *extra,
    )
