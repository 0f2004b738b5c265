"""The offsets that an ingest has read, as ranges per topic partition.

A run of offsets without a gap is one row, so the table grows with the gaps of the log and not with
its messages. Copies of a message are recognised however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEEN_COLUMNS = ["topic", "part_id", "start", "until"]
SEEN_SCHEMA = "topic string, part_id int, start bigint, until bigint"
PART = ["topic", "part_id"]
# Offsets that are compared with the same ranges, and those joined to ranges by one task.
BLOCK = 1 << 12
RUN = 1 << 20


def nothing_seen(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SEEN_SCHEMA)


def _block(offset: str, size: int) -> F.Column:
    return F.floor(F.col(offset) / size)


def joined_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges that touch or overlap become one, within each group of ``keys``."""
    before = Window.partitionBy(*keys).orderBy("start", "until").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("start", "until").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranges.withColumn("_reached", F.max("until").over(before))
    opens = F.when(F.col("_reached").isNull() | (F.col("start") > F.col("_reached")), 1).otherwise(0)
    numbered = reached.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(upto))
    return numbered.groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("until").alias("until")).drop("_run")


def with_positions(seen: DataFrame, positions: DataFrame) -> DataFrame:
    """``seen`` after also reading ``positions`` (``topic, part_id, msg_offset``).

    Offsets are joined to ranges within runs of ``RUN`` offsets first, so that a large
    partition is spread over many tasks.
    """
    single = positions.select(*PART, F.col("msg_offset").alias("start"), (F.col("msg_offset") + 1).alias("until"), _block("msg_offset", RUN).alias("_of"))
    new = joined_ranges(single, [*PART, "_of"]).select(*SEEN_COLUMNS)
    return joined_ranges(seen.select(*SEEN_COLUMNS).unionByName(new), PART).select(*SEEN_COLUMNS)


def ranges_to_check(seen: DataFrame, positions: DataFrame) -> DataFrame:
    """The seen ranges that reach into each block of offsets which ``positions`` touch.

    Offsets beyond all that was read, the usual case, leave no rows.
    """
    blocks = positions.select(*PART, _block("msg_offset", BLOCK).alias("_block")).distinct()
    near = (F.col("start") < (F.col("_block") + 1) * BLOCK) & (F.col("until") > F.col("_block") * BLOCK)
    return blocks.join(seen, PART).where(near).groupBy(*PART, "_block").agg(F.collect_list(F.struct("start", "until")).alias("_ranges"))


def unseen(messages: DataFrame, checked: DataFrame) -> DataFrame:
    """The messages whose offset lies in none of the ranges of ``ranges_to_check``."""
    own = messages.withColumn("_block", _block("msg_offset", BLOCK)).join(checked, [*PART, "_block"], "left")
    inside = F.exists("_ranges", lambda r: (r["start"] <= F.col("msg_offset")) & (F.col("msg_offset") < r["until"]))
    return own.where(~F.coalesce(inside, F.lit(False))).select(*messages.columns)
