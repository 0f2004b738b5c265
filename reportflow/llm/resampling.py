"""Draw the documents that look most like a target text collection.

A text's features are its words and pairs of neighbouring words, hashed to buckets. A bucket
that is more common in the target than in the corpus has a positive gain, and a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, with odds that grow with their weight.

The order comes from a distributed radix sort: one stable counting sort per digit of the
composite key, from the last digit to the first. Each pass counts the rows per digit and block,
turns the counts into global offsets, and so knows every row's destination without comparing keys.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reportflow.llm.tables import stored

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
BUCKETS = 10_000
# Bytes of one text handled at a time.
TEXT_BLOCK = 1 << 20
DIGIT_BITS = 16
# Rows of one block of the radix sort, as a power of two.
BLOCK_BITS = 20
SIGN = -(1 << 63)


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of a text's words and word pairs, block by block, as (number of words, buckets)."""
    text, start, last = text.lower(), 0, None
    while start < len(text):
        gap = NO_WORD.search(text, start + TEXT_BLOCK)
        end = gap.start() if gap else len(text)
        words = WORD.findall(text, start, end)
        start = end
        if words:
            single = list(map(crc32, words))
            if last is None:
                firsts, seconds = single, words[1:]
            else:
                firsts, seconds = [last, *single], words
            pairs = map(crc32, [b" " + word for word in seconds], firsts)
            yield len(words), np.fromiter(chain(single, pairs), np.int64) % buckets
            last = single[-1]


def _counted(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for _, found in feature_buckets(text.as_py() or b"", buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    read = texts.select(F.col(text).cast("string").cast("binary").alias("text"))
    counts = np.zeros(buckets, np.int64)
    for row in read.mapInArrow(_counted(buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, how much more common it is in the target: 1000 times the log ratio of the
    smoothed shares, rounded down."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = lambda s, t: (t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(corpus, target, strict=True)], np.int64)


def _weighed(gains: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words = n_features = total = 0
                for words, found in feature_buckets(text.as_py() or b"", len(gains)):
                    n_words, n_features, total = n_words + words, n_features + len(found), total + int(gains[found].sum())
                rows.append((n_words, n_features, total // n_features if n_features else 0))
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.record_batch([batch.column("key"), *(pa.array(numbers[:, i]) for i in range(3))], names=["key", "n_words", "n_features", "weight"])

    return run


def _moved(rows: DataFrame, digit: Column) -> DataFrame:
    """One counting sort: rows with smaller digits first, equal digits in their old order.

    ``slot`` is a row's place among all rows and ``block`` a run of places. A row's new place is the
    number of rows with smaller digits, plus those with its digit in earlier blocks, plus those
    before it in its own block.
    """
    columns = [c for c in rows.columns if c not in ("slot", "block")]
    rows = rows.withColumn("digit", digit)
    cells = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    digits = cells.groupBy("digit").agg(F.sum("n").alias("n"))
    smaller = digits.select("digit", (F.sum("n").over(W.orderBy("digit")) - F.col("n")).alias("smaller"))
    earlier = F.sum("n").over(W.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = cells.select("digit", "block", earlier.alias("earlier")).join(smaller, "digit")
    own = F.row_number().over(W.partitionBy("digit", "block").orderBy("slot")) - 1
    slot = F.col("smaller") + F.col("earlier") + F.col("own")
    placed = rows.withColumn("own", own).join(starts, ["digit", "block"]).select(*columns, slot.alias("slot"))
    return stored(placed.withColumn("block", F.shiftright("slot", BLOCK_BITS)), "radix-pass")


def radix_sorted(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows (``slot``, from 0) by whole-number columns, the most important first.

    Rows that are equal in all of them are numbered in the order in which they were stored.
    """
    rows = stored(rows.withColumn("slot", F.monotonically_increasing_id()).withColumn("block", F.shiftright("slot", BLOCK_BITS)), "radix-pass")
    keys = [column.bitwiseXOR(F.lit(SIGN)) for column in order]  # so that unsigned digits sort signed numbers
    ends = rows.agg(*[f(column) for column in order for f in (F.min, F.max)]).first()
    for i in reversed(range(len(order))):
        low, high = ends[2 * i], ends[2 * i + 1]
        # Digits in front of the first bit in which the ends differ are the same in all rows.
        bits = 0 if low is None else ((low ^ high) & ((1 << 64) - 1)).bit_length()
        for shift in range(0, bits, DIGIT_BITS):
            rows = _moved(rows, F.shiftrightunsigned(keys[i], shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    if all(low == high for low, high in zip(ends[::2], ends[1::2], strict=True)):
        rows = _moved(rows, F.lit(0))  # no digit differs: only close the gaps between the numbers
    return rows


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_words`` words.

    Returns every document's ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1 in the order drawn, null for the others). Ties go to the smaller key.

    Keys are whole numbers. A null or empty text has no features, weight 0 and is never drawn. Rows
    that repeat a key are documents of their own with the same noise; a null key counts as 0.
    Without target texts the weights favour rare features only.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    weighed = read.mapInArrow(_weighed(gains), "key long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce("key", F.lit(0)).cast("string"))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")
    long_enough = F.col("n_words") >= min_words
    ranked = radix_sorted(scored.where(long_enough), [F.bitwise_not("score"), F.coalesce("key", F.lit(0))])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("slot") < drawn, F.col("slot") + 1)
    columns = [F.col("key").alias(key), "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
