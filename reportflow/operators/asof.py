"""Joining each row with the latest row of another table at or before its time.

Both tables are laid in one order, by key and time, and cut into pieces of about equal size. A
key with very many rows so spans several pieces, each handled by its own task; what crosses
the borders is one row per border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.plans.snapshots import write_and_read


def asof_join(left: DataFrame, right: DataFrame, by: str, order: list[str], name: str = "latest") -> DataFrame:
    """Add to each row of ``left`` the struct ``name``: the row of ``right`` with the same ``by`` and
    the greatest ``order`` among those whose time is not after the left row's.

    The time is ``order[0]``, a column of both tables; the other columns of ``order`` settle ties
    between rows of ``right``. Left rows with a null key or time, or without such a row, get null.
    Rows of ``left`` that are equal all stay; copies of rows of ``right`` change nothing.
    """
    time = order[0]
    fields = [*order, *[c for c in right.columns if c not in (*order, by)]]
    found, own = F.struct(*fields).alias("_right"), F.struct(*left.columns).alias("_left")
    known = right.where(F.col(by).isNotNull() & F.col(time).isNotNull())
    # At equal times the rows of the right table come first.
    rows = known.select(F.col(by).alias("_by"), F.col(time).alias("_time"), F.lit(0).alias("_side"), found).unionByName(
        left.select(F.col(by).alias("_by"), F.col(time).alias("_time"), F.lit(1).alias("_side"), own), allowMissingColumns=True
    )
    pieces = rows.repartitionByRange("_by", "_time", "_side").withColumn("_piece", F.spark_partition_id())
    pieces = write_and_read(left.sparkSession, pieces, "asof_pieces")

    before = Window.partitionBy("_piece", "_by").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, 0)
    inside = pieces.withColumn("_inside", F.max("_right").over(before)).where("_side = 1")
    # Only a key that goes on from one piece to the next has something carried over.
    ends = pieces.where("_by is not null").groupBy("_by", "_piece").agg(F.max("_right").alias("_last"))
    earlier = Window.partitionBy("_by").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.max("_last").over(earlier)).where("_carried is not null").select("_by", "_piece", "_carried")
    latest = F.when(F.col("_time").isNotNull(), F.coalesce("_inside", "_carried"))
    return inside.join(carried, ["_by", "_piece"], "left").select("_left.*", latest.alias(name))


def with_previous(rows: DataFrame, by: str, order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """Add to each row the struct ``name``: ``columns`` of the row before it in ``order`` among those
    with the same ``by``; null for the first. ``order`` tells all rows of a key apart.

    Rows with a null key are left out.
    """
    pieces = rows.where(F.col(by).isNotNull()).repartitionByRange(by, *order).withColumn("_piece", F.spark_partition_id())
    pieces = write_and_read(rows.sparkSession, pieces, "ordered_pieces")
    own = F.struct(*columns)
    inside = pieces.withColumn("_inside", F.lag(own).over(Window.partitionBy("_piece", by).orderBy(*order)))
    ends = pieces.groupBy(by, "_piece").agg(F.max_by(own, F.struct(*order)).alias("_last"))
    carried = ends.withColumn("_carried", F.lag("_last").over(Window.partitionBy(by).orderBy("_piece"))).where("_carried is not null")
    joined = inside.join(carried.select(by, "_piece", "_carried"), [by, "_piece"], "left")
    return joined.select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))
