"""A quality score per text: logistic regression on hashed word n-grams.

The features are n-grams of one to three words. Words enter in two spellings: as they are
written, and by the kinds of characters they hold, which also covers words never seen before.
Each n-gram is hashed to a position of one weight vector. The weights are learned with
follow-the-regularised-leader updates, which keep most of them at zero, and a text's score is
the sparse dot product of its features with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.llm.words import Words, chunks, grams, mix

BITS = 18
# Most labelled documents that the model learns from; beyond that, a fixed choice of them.
MAX_TRAINING_DOCS = 6_000
EPOCHS = 3

# Kinds of characters: lower case, upper case, digit, other letters, and each ASCII sign alone.
KINDS = np.zeros(256, np.uint64)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 4, 8
for _k, _sign in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
    KINDS[_sign] = 1 << (4 + _k)
REPEATED = np.uint64(1 << 40)


def _kinds(words: Words) -> np.ndarray:
    """For each word the set of its characters' kinds, and whether it repeats the word before."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    kinds = np.bitwise_or.reduceat(KINDS[words.data], words.starts)
    spelled = words.hashes()
    same = np.zeros(len(kinds), bool)
    same[1:] = spelled[1:] == spelled[:-1]
    return mix(kinds | np.where(same, REPEATED, np.uint64(0)))


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features, ordered by text: (text, position, value).

    The value is 1 + log(count), scaled so that each text's written n-grams, and its n-grams of
    kinds, each have length 1.
    """
    owner = words.owner()
    n_texts = len(words.bounds) - 1
    parts = []
    for kind, (hashes, sizes) in enumerate([(words.hashes(), (1, 2)), (_kinds(words), (1, 2, 3))]):
        entries = []
        for size in sizes:
            found, at = grams(hashes, words.first, size)
            place = mix(found + np.uint64(8 * kind + size)) >> np.uint64(65 - BITS)
            entries.append((owner[at].astype(np.uint64) << np.uint64(BITS)) | np.uint64(kind << (BITS - 1)) | place)
        entries, counts = np.unique(np.concatenate(entries), return_counts=True)
        text = (entries >> np.uint64(BITS)).astype(np.int64)
        values = 1 + np.log(counts)
        norms = np.sqrt(np.bincount(text, values * values, minlength=n_texts))
        parts.append((text, (entries & np.uint64((1 << BITS) - 1)).astype(np.int64), values / norms[text]))
    text, place, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(text, kind="stable")
    return text[order], place[order], values[order]


class Learner:
    """Follow the regularised leader, with a learning rate of its own for each weight."""

    def __init__(self, rate: float = 0.5, l1: float = 0.5, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        return np.where(np.abs(sums) <= self.l1, 0, (np.sign(sums) * self.l1 - sums) / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2))

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        squares = self.squares[at]
        self.sums[at] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] += slope * slope


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One weight vector from all rows of the task, the last weight being the bias."""
    rows = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for low, high, words in chunks(batch.column("text")):
            text, place, values = features(words)
            cuts = np.searchsorted(text, np.arange(high - low + 1))
            rows += [(np.append(place[a:b], 1 << BITS), np.append(values[a:b], 1.0), y) for a, b, y in zip(cuts[:-1], cuts[1:], labels[low:high], strict=True)]
    learner = Learner()
    for _ in range(EPOCHS):
        for at, values, label in rows:
            learner.update(at, values, label)
    yield pa.record_batch([pa.array([learner.weights().astype("<f4").tobytes()], pa.binary())], names=["weights"])


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learned from a bounded frame with ``text`` and ``label`` (0 or 1).

    The rows pass through one task, as the updates follow one another; ``order`` fixes their
    order, so that a rerun gives the same weights.
    """
    task = labelled.repartition(1).sortWithinPartitions("order").select(F.col("text"), F.col("label").cast("int"))
    return np.frombuffer(task.mapInArrow(_trained, "weights binary").first().weights, "<f4")


def _scorer(weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for low, high, words in chunks(batch.column("text")):
                text, place, values = features(words)
                dots = np.bincount(text, weights[place] * values, minlength=high - low) + weights[-1]
                scores.append(1 / (1 + np.exp(-np.clip(dots, -30, 30))))
            yield pa.record_batch([batch.column("key"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["key", "score"])

    return run


def score_documents(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` (0 to 1, higher is better) of every row.

    A null text, or one without words, gets the score that the bias alone gives.
    """
    kind = docs.schema[key].dataType
    read = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))
    return read.mapInArrow(_scorer(weights), "key string, score double").select(F.col("key").cast(kind).alias(key), "score")


def training_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Texts with labels to learn from: at most ``most``, chosen by a hash of their keys.

    Only the chosen keys and labels are sent to the tasks that read the texts.
    """
    own = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    chosen = own.withColumn("order", F.xxhash64(key)).orderBy("order", key, "label").limit(most)
    return docs.select(key, "text").join(F.broadcast(chosen), key)
