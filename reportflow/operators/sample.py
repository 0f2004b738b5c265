"""Seeded, uniform samples of rejected messages per reason, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ["topic", "part_id", "msg_offset"]
_MANTISSA = (1 << 53) - 1


def _uniform(seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) per position, fixed by ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in POSITION])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def sample_per_group(df: DataFrame, group: str, per_group: int, seed: int = 0) -> DataFrame:
    """``min(per_group, n)`` rows of each group, each row equally likely; same seed, same rows.

    Every row draws a seeded uniform number and the ``per_group`` smallest numbers of each group
    win: a uniform random subset. Spark plans the ranking filter with a partial limit before the
    shuffle, as long as ``per_group`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_u", *POSITION))
    drawn = df.withColumn("_u", _uniform(seed)).withColumn("_r", rank)
    return drawn.where(F.col("_r") <= per_group).drop("_u", "_r")
