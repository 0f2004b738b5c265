"""Quality rules on documents and on the hosts they come from.

Every text is measured and tested against the document rules. A host's documents then speak for
each other: its failures are counted, and its failure rate is drawn towards the rate of all
hosts by a beta prior fitted to them, so that a host with few documents is not judged by chance.
Documents of a host whose rate stays too high go, even those that pass the rules themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.llm.tables import stored
from reportflow.llm.words import IN_WORD, Words, chunks, grams, span_hashes

IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
# Bytes that start a character: all but UTF-8 continuation bytes.
IS_CHAR = (np.arange(256) & 0xC0) != 0x80
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 3
# The prior weighs at least as much as so many documents, however much the hosts differ.
MIN_PRIOR_DOCS = 10.0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another entry of the same text, and which equal an earlier one."""
    order = np.lexsort((values, owner))
    same = (np.diff(values[order]) == 0) & (np.diff(owner[order]) == 0)
    again, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later


def measure(words: Words) -> list[np.ndarray]:
    """The values of ``MEASURES`` for each text."""
    data, bounds = words.data, words.bounds
    found, at = grams(words.hashes(), words.first, WINDOW)
    owner = words.owner()
    again, _ = _repeated(found, owner[at])
    covered = np.zeros(len(words.starts), bool)
    for k in range(WINDOW):
        covered[at[again] + k] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, bounds[:-1])
    starts = starts[starts < len(data)]
    ends = np.searchsorted(breaks, starts)
    ends = np.append(breaks, len(data))[ends]
    text = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(ends, bounds[text + 1])
    in_word = IN_WORD[data]
    sums = np.concatenate([[0], np.cumsum(in_word, dtype=np.int64)])
    full = sums[ends] > sums[starts]
    _, later = _repeated(span_hashes(data, starts[full], ends[full]), text[full])
    n_texts = len(bounds) - 1
    return [
        words.counts,
        _per_text(in_word & IS_CHAR[data], bounds),
        _per_text(IS_SYMBOL[data], bounds),
        np.bincount(text[full][later], minlength=n_texts),
        np.bincount(owner[covered], minlength=n_texts),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure(words) for _, _, words in chunks(batch.column("text"))]
        if parts:
            values = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts, strict=True)]
            yield pa.record_batch([batch.column("key"), batch.column("host"), *values], names=["key", "host", *MEASURES])


def host_verdicts(docs: DataFrame, max_rate: float) -> DataFrame:
    """Per host its documents, its failures, its drawn-in failure rate and ``host_failed``.

    ``docs`` has ``host`` and ``base_failed``. The prior is the beta distribution with the mean
    and variance of the hosts' own rates, after the variance that chance alone would give is
    taken off. A null host is a host of its own.
    """
    hosts = docs.groupBy("host").agg(F.count("*").alias("host_docs"), F.count_if("base_failed").alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_docs"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean) * (chance or 0.0)
    strength = max(mean * (1 - mean) / max((spread or 0.0) - noise, 1e-6) - 1, MIN_PRIOR_DOCS)
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_failed", F.col("host_rate") > max_rate)


def judge_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Measure every text, apply the document rules, then the host rule.

    Returns one row per input row: the key, the measures (``n_words``, ``word_chars``: characters
    in words, ``n_symbols``: characters of ``#*$%&|<>``, ``n_dup_lines``: lines with a word that
    equal an earlier line, ``n_repeat_words``: words within three-word windows that occur at
    least twice), ``base_failed``, ``host_rate``, ``host_failed`` and ``kept``. A text fails with
    fewer than ``min_words`` words or with more than ``max_repeat_percent`` percent of its words
    repeated. Null counts as an empty text, which fails. Rows that repeat a key stay separate.
    """
    kind = docs.schema[key].dataType
    read = docs.select(F.col(key).cast("string").alias("key"), F.col(host).cast("string").alias("host"), F.col(text).cast("string").alias("text"))
    measured = read.mapInArrow(_measured, "key string, host string, " + ", ".join(f"{m} long" for m in MEASURES))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "host-rules")
    hosts = host_verdicts(measured, max_host_rate).select(F.col("host").alias("_host"), "host_rate", "host_failed")
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
    return judged.select(F.col("key").cast(kind).alias(key), *MEASURES, "base_failed", "host_rate", "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
