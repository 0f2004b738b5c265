"""Business keys, digests and store row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
# A null key part is written as these four letters, so it collides with the text "null".
NULL_PART = "null"


def composite_key(*parts: Column | str, sep: str = KEY_SEPARATOR) -> Column:
    """Join key parts with ``sep``; a null part becomes ``null``. No trimming or escaping.

    ``concat_ws`` alone skips nulls, which would shift the parts, so each part is coalesced first.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(NULL_PART)) for c in cols])


def digest(text: Column) -> Column:
    """MD5 of the UTF-8 bytes as 32 lower-case hex characters; null for null."""
    return F.md5(text)


def row_key(key: Column) -> Column:
    """Characters 9 to 24 of the hex MD5 of the key: an evenly spread 16-character row key."""
    return F.substring(F.md5(key), 9, 16)


def with_composite_key(df: DataFrame, cols: list[str], out: str = "composite_key") -> DataFrame:
    return df.withColumn(out, composite_key(*cols))


def with_digest(df: DataFrame, col: str, out: str = "digest") -> DataFrame:
    return df.withColumn(out, digest(F.col(col)))


def with_row_key(df: DataFrame, cols: list[str], out: str = "row_key") -> DataFrame:
    return df.withColumn(out, row_key(composite_key(*cols)))
