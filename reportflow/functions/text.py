"""Text columns: UTF-8 repair, blank tests, byte-order marks and byte lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed and carriage return.
JSON_SPACE = "[ \\t\\r\\n]"
BYTE_ORDER_MARK = "﻿"


def decode_utf8(raw: Column) -> Column:
    """Bytes to text. Each maximal ill-formed byte subsequence becomes one U+FFFD.

    Nothing else changes: a byte-order mark, white space and case are kept; null stays null.
    """
    return F.make_valid_utf8(raw.cast("string"))


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def is_blank(text: Column) -> Column:
    """True for null text and for text made only of JSON white space."""
    return text.isNull() | text.rlike("^" + JSON_SPACE + "*\\z")


def utf8_length(text: Column) -> Column:
    """Number of bytes of the UTF-8 encoding; null for null."""
    return F.octet_length(text).cast("bigint")
