"""Latest write per key, and merging new cells into the report store.

A store cell shows its last write. Writes are ordered by ``(ts, part_id, msg_offset)``, which
does not depend on how the log was cut into batches, so the result ignores input order, batch
boundaries and repeated deliveries.

Every "latest" here is a ``max_by`` aggregate: Spark computes it partially on each map task,
so at most one row per key and task crosses the shuffle, even for a very hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.operators.cells import BUSINESS_KEY, CELL_COLUMNS

WRITE_ORDER = ["ts", "part_id", "msg_offset"]
CELL_KEY = ["row_key", "family", "qualifier"]


def write_order() -> Column:
    return F.struct(*[F.col(c) for c in WRITE_ORDER])


def latest_by(df: DataFrame, keys: list[str], values: list[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest write order."""
    aggs = [F.max_by(F.struct(*[F.col(v) for v in values]), write_order()).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_w").getField(v).alias(v) for v in values]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def latest_per_key(valid_with_report: DataFrame) -> DataFrame:
    """Last valid message per business key ``(id_card, type, business_number)``, with ``n_writes``.

    Null key parts group together and differ from the text ``null``.
    """
    values = ["topic", "part_id", "msg_offset", "ts", "tenant_id", "report"]
    return latest_by(valid_with_report, BUSINESS_KEY, values, count_as="n_writes")


def current_reports(cells: DataFrame) -> DataFrame:
    """Current report per row key: the winner's report, time, position and business key."""
    values = [*BUSINESS_KEY, "report", "ts", "topic", "part_id", "msg_offset"]
    return latest_by(cells, ["row_key"], values)


def reports_as_of(cells: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Current report per row key as it stood at ``as_of``: later-stamped writes are ignored."""
    limit = F.lit(as_of).cast("timestamp")
    return current_reports(cells.where(F.col("ts") <= limit))


def latest_store_versions(store: DataFrame) -> DataFrame:
    """Newest version of every store cell by ``ts``, with its version count."""
    out = store.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("value", "ts"), F.col("ts")).alias("_v"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return out.select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.ts").alias("ts"), "n_versions")


def upsert_reports(cells: DataFrame, store: DataFrame | None) -> DataFrame:
    """Insert or replace cells in the store; never delete.

    A cell written by any message takes its last message's report, time and position, whatever
    the store's versions say, because a write always replaces. Other cells keep the store's
    newest version with a null position. Row keys compare exactly: upper-case hex is another cell.
    """
    written = latest_by(cells, CELL_KEY, ["report", "ts", "topic", "part_id", "msg_offset"])
    if store is None:
        return written.select(*CELL_COLUMNS)
    store = store.withColumnRenamed("report", "value")  # a store written by an earlier merge
    kept = latest_store_versions(store).select(*CELL_KEY, F.col("value").alias("_sv"), F.col("ts").alias("_sts"))
    merged = written.join(kept, CELL_KEY, "full_outer")
    from_message = F.col("msg_offset").isNotNull()
    return merged.select(
        *CELL_KEY,
        F.when(from_message, F.col("report")).otherwise(F.col("_sv")).alias("report"),
        F.when(from_message, F.col("ts")).otherwise(F.col("_sts")).alias("ts"),
        "topic",
        "part_id",
        "msg_offset",
    )
