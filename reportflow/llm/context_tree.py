"""Log probabilities of texts under a context tree of bytes, weighted over all context lengths.

The model predicts a text bit by bit. For every context of 0 to ``DEPTH`` bytes before a byte, and
every beginning of the byte's bits, the training texts give counts of zeros and ones, and from
them the Krichevsky-Trofimov estimate (n + 1/2) / (all + 1). Context-tree weighting mixes the
estimates of all context lengths: a context's share is the probability that it alone gives to
the training bits, against that of the longer contexts below it. Contexts never seen in training
take no part.

Texts are modelled with A to Z in lower case and each run of white space as one space, followed by
an end mark, so that word model and byte model give probabilities of the same thing.

The corpus is handled in chunks of whole documents. A chunk lists its different words and n-grams
(``DEPTH`` bytes and the next one), dealt over a number of parts. The counts of a part are added up
over all chunks, turned into probabilities, and sent back to the chunks that need them. So no
task holds the whole model. Lists travel packed, as one binary value per chunk and part.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.llm.tables import stored
from reportflow.llm.words import mix

DEPTH = 5
# Contexts shorter than this are weighted together on the driver: texts have some 10,000 to 1,000,000
# different runs of so many bytes, however many texts there are.
SHORT = 3
END = b"\xff"
CHUNK_BYTES = 32 << 20
BLOCK_BYTES = 2 << 20
PARTS = 1024
# Texts scored at a time: their numbers take 16 bits beside an n-gram, so ``DEPTH`` is at most 5.
MOST_TEXTS = 1 << 16
BYTE = np.uint64(255)
# Added to the negative log probabilities of unknown words, to tell them from known ones.
UNKNOWN = 1000.0


def spell(text: bytes | None) -> bytes:
    """A text as the model sees it."""
    return b" ".join((text or b"").lower().split()) + END


def gram_keys(text: bytes, depth: int = DEPTH) -> Iterator[np.ndarray]:
    """For every byte of a spelled text the n-gram it ends, in blocks. The nearest byte of the
    context comes first in the number and the byte itself last; before the text lie end marks."""
    for start in range(0, len(text), BLOCK_BYTES):
        before = text[max(0, start - depth) : start].rjust(depth, END)
        data = np.frombuffer(before + text[start : start + BLOCK_BYTES], np.uint8).astype(np.uint64)
        keys = np.zeros(len(data) - depth, np.uint64)
        for back in range(1, depth + 1):
            keys = (keys << np.uint64(8)) | data[depth - back : len(data) - back]
        yield (keys << np.uint64(8)) | data[depth:]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x >= 1/2, from Stirling's series at x + 8."""
    shift = np.ones(len(x))
    for i in range(8):
        shift *= x + i
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(shift)


def bits_of_tree(keys: np.ndarray, counts: np.ndarray, depth: int, shortest: int, below: list[np.ndarray] | None = None) -> Iterator[tuple]:
    """Weigh the contexts of ``shortest`` to ``depth`` bytes of sorted n-grams, bit by bit.

    Yields for each of the eight bits (1) from the longest context to the shortest, the probability
    of the n-gram's own bit and the context's share in the mixture, per n-gram; the probability is
    not a number where training never saw the context; (2) the contexts one byte shorter than
    ``shortest``, with the summed log weights of their longer contexts. ``below`` has such sums
    for the longest contexts.
    """
    levels = []
    for length in range(depth, shortest - 1, -1):
        if length == depth:
            levels.append((keys, np.arange(len(keys)), counts))
        else:
            own = ((keys >> np.uint64(8 * (depth - length + 1))) << np.uint64(8)) | (keys & BYTE)
            own, at = np.unique(own, return_inverse=True)
            levels.append((own, at, np.bincount(at, counts, len(own))))
    for k in range(8):
        steps, longer = [], None if below is None else below[k]
        for own, at, n in levels:
            node, bit = own >> np.uint64(8 - k), ((own >> np.uint64(7 - k)) & np.uint64(1)).astype(np.int64)
            new = np.append(True, node[1:] != node[:-1])
            starts, index = np.flatnonzero(new), np.cumsum(new) - 1
            total, ones = np.add.reduceat(n, starts), np.add.reduceat(n * bit, starts)
            alone = log_gamma(total - ones + 0.5) + log_gamma(ones + 0.5) - log_gamma(total + 1) - math.log(math.pi)
            weight = alone if longer is None else np.logaddexp(alone, longer) - math.log(2)
            share = np.exp(alone - math.log(2) - weight)
            seen = total[index]
            own_bit = (np.where(bit == 1, ones[index], seen - ones[index]) + 0.5) / (seen + 1)
            steps.append((np.where(seen > 0, own_bit, np.nan)[at], share[index][at]))
            node = node[starts]
            shorter = ((node >> np.uint64(8 + k)) << np.uint64(k)) | (node & np.uint64((1 << k) - 1))
            parents, inverse = np.unique(shorter, return_inverse=True)
            longer = np.bincount(inverse, weight, len(parents))
        yield steps, (parents, longer)


def mixed(steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The weighted probability of each n-gram's bit, from the longest context to the shortest."""
    result = np.full(len(steps[0][0]), np.nan)
    for own, share in steps:
        result = np.where(np.isnan(result), own, share * own + (1 - share) * result)
    return np.where(np.isnan(result), 0.5, result)


def added(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted table of keys and counts from several."""
    keys, counts = (np.concatenate(x) for x in zip(*tables, strict=True))
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


class Counts:
    """Counts of n-grams, added up as they come in."""

    def __init__(self) -> None:
        self.tables, self.waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.tables.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(BLOCK_BYTES, len(self.tables[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.tables, self.waiting = [added(self.tables)], 0
        return self.tables[0]


def part_of(keys: np.ndarray, depth: int, parts: int = PARTS) -> np.ndarray:
    """The part of each n-gram. Those with the same last ``SHORT`` bytes of context stay together."""
    return (mix((keys >> np.uint64(8 * (depth - SHORT + 1))) + np.uint64(1)) % np.uint64(parts)).astype(np.int64)


CHUNKS = pa.schema(
    [("chunk", pa.int64()), ("key", pa.string()), ("held_out", pa.bool_()), ("data", pa.binary())]
    + [("part", pa.int32()), ("words", pa.binary()), ("grams", pa.binary()), ("counts", pa.binary())]
)
CHUNKS_DDL = "chunk long, key string, held_out boolean, data binary, part int, words binary, grams binary, counts binary"


def _rows(chunk: int, rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Rows of a chunk in batches of about ``BLOCK_BYTES`` bytes."""
    size, held = 0, []
    for row in rows:
        held.append(row | {"chunk": chunk})
        size += 100 + sum(len(x) for x in row.values() if isinstance(x, bytes))
        if size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(held, CHUNKS)
            size, held = 0, []
    if held:
        yield pa.RecordBatch.from_pylist(held, CHUNKS)


def _chunked(depth: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of three kinds: spelled documents, and the words and n-grams of their chunk with
        the number of times that the chunk's training documents hold them."""
        task, number = TaskContext.get().partitionId(), 0
        rows, size, words, grams = [], 0, Counter(), Counts()
        blocks: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def count() -> None:
            for held_out, keys in blocks.items():
                if keys:
                    found, counts = np.unique(np.concatenate(keys), return_counts=True)
                    grams.add(found, np.zeros(len(found), np.int64) if held_out else counts)
                    keys.clear()

        def flush() -> Iterator[pa.RecordBatch]:
            count()
            chunk = (task << 24) + number
            yield from _rows(chunk, rows)
            parts: list[list[bytes]] = [[] for _ in range(PARTS)]
            for word in words:
                parts[crc32(word) % PARTS].append(word)
            yield from _rows(chunk, [{"part": i, "words": b" ".join(own), "counts": np.array([words[w] for w in own], "<i8").tobytes()} for i, own in enumerate(parts) if own])
            keys, counts = grams.total()
            own = part_of(keys, depth, PARTS)
            order = np.argsort(own, kind="stable")
            keys, counts, cuts = keys[order], counts[order], np.searchsorted(own[order], np.arange(PARTS + 1)).tolist()
            yield from _rows(chunk, [{"part": i, "grams": keys[a:b].tobytes(), "counts": counts[a:b].tobytes()} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])

        waiting = 0
        for batch in batches:
            for key, held_out, text in zip(*batch.columns, strict=True):
                held_out, data = held_out.as_py(), spell(text.as_py())
                rows.append({"key": key.as_py(), "held_out": held_out, "data": data})
                found = data[:-1].split()
                found.append(b"")  # the end of the text
                words.update(dict.fromkeys(found, 0) if held_out else found)
                for keys in gram_keys(data, depth):
                    blocks[held_out].append(keys)
                    waiting += len(keys)
                    if waiting >= BLOCK_BYTES:
                        count()
                        waiting = 0
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield from flush()
                    number, rows, size, words, grams = number + 1, [], 0, Counter(), Counts()
        if rows:
            yield from flush()

    return run


def _by_part(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each part, as (part, rows), from rows in order of parts."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("part", *names)), strict=True))
    return ((part, (row[1:] for row in own)) for part, own in groupby(rows, itemgetter(0)))


def _numbers(packed: bytes, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(packed, kind)


WORD_TOTALS = pa.schema([("part", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), ("n", pa.int64()), ("known", pa.int64())])


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows in _by_part(batches, "words", "counts"):
        total: Counter = Counter()
        for words, counts in rows:
            for word, n in zip(words.split(b" "), _numbers(counts).tolist(), strict=True):
                total[word] += n
        counts = np.fromiter(total.values(), np.int64, len(total))
        yield pa.RecordBatch.from_pylist([{"part": part, "words": b" ".join(total), "counts": counts.tobytes(), "n": int(counts.sum()), "known": int((counts > 0).sum())}], WORD_TOTALS)


def _gram_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows in _by_part(batches, "grams", "counts"):
        total = Counts()
        for grams, counts in rows:
            total.add(_numbers(grams, "<u8"), _numbers(counts))
        keys, counts = total.total()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([keys.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary())], names=["part", "grams", "counts"])


def short_keys(keys: np.ndarray, depth: int) -> np.ndarray:
    """The n-grams cut to ``SHORT - 1`` bytes of context."""
    return ((keys >> np.uint64(8 * (depth - SHORT + 2))) << np.uint64(8)) | (keys & BYTE)


def _summed(depth: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the short contexts need: log weights of their longer contexts, and counts (bit 8)."""
        for _, rows in _by_part(batches, "grams", "counts"):
            for grams, counts in rows:
                keys, counts = _numbers(grams, "<u8"), _numbers(counts)
                sums = [sums for _, sums in bits_of_tree(keys, counts, depth, SHORT)]
                nodes, inverse = np.unique(short_keys(keys, depth), return_inverse=True)
                for k, (nodes, totals) in enumerate([*sums, (nodes, np.bincount(inverse, counts))]):
                    yield pa.record_batch([pa.array(np.full(len(nodes), k, np.int32)), pa.array(nodes.astype(np.int64)), pa.array(totals)], names=["bit", "node", "total"])

    return run


ANSWERS = "chunk long, words binary, grams binary, numbers binary"


def _answer(chunk: int, numbers: np.ndarray, words: bytes | None = None, grams: bytes | None = None) -> pa.RecordBatch:
    return pa.record_batch([pa.array([chunk]), pa.array([words], pa.binary()), pa.array([grams], pa.binary()), pa.array([numbers.tobytes()], pa.binary())], names=["chunk", "words", "grams", "numbers"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers each chunk with the total counts of its words. A part's totals come first."""
    for _, rows in _by_part(batches, "chunk", "words", "counts"):
        _, words, counts = next(rows)
        total = dict(zip(words.split(b" "), _numbers(counts).tolist(), strict=True))
        for chunk, words, _ in rows:
            yield _answer(chunk, np.array([total[w] for w in words.split(b" ")], "<i8"), words=words)


def _gram_values(depth: int, tops: list[tuple[np.ndarray, np.ndarray]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers each chunk with the log10 probabilities of its n-grams. A part's totals come first."""
        (top_keys, top_counts), below = tops[8], [sums for _, sums in tops[:8]]
        top = [steps for steps, _ in bits_of_tree(top_keys, top_counts, SHORT - 1, 0, below)]
        for _, rows in _by_part(batches, "chunk", "grams", "counts"):
            _, grams, counts = next(rows)
            keys = _numbers(grams, "<u8")
            at, values = np.searchsorted(top_keys, short_keys(keys, depth)), np.zeros(len(keys))
            for k, (steps, _) in enumerate(bits_of_tree(keys, _numbers(counts), depth, SHORT)):
                values += np.log10(mixed(steps + [(own[at], share[at]) for own, share in top[k]]))
            for chunk, grams, _ in rows:
                yield _answer(chunk, values[np.searchsorted(keys, _numbers(grams, "<u8"))], grams=grams)

    return run


def summed_values(block: list[tuple[int, np.ndarray]], keys: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text the sum of its n-grams' values. Equal n-grams of all texts of the block are brought
    together by sorting, and each is looked up once in the sorted ``keys``."""
    place = np.repeat(np.arange(len(block), dtype=np.uint64), [len(own) for _, own in block])
    found = np.sort((np.concatenate([own for _, own in block]) << np.uint64(16)) | place)
    grams = found >> np.uint64(16)
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    value = np.repeat(values[np.searchsorted(keys, grams[starts])], np.diff(np.append(starts, len(grams))))
    sums = np.bincount((found & np.uint64(MOST_TEXTS - 1)).astype(np.int64), value, len(block))
    return np.bincount([text for text, _ in block], sums, n_texts)


def _scored(depth: int, n_tokens: int, n_words: int) -> Callable:
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The documents of one chunk, given the counts of its words and the values of its n-grams."""
        words, keys, values = {}, [], []
        for own_words, grams, numbers in zip(*(answers[name].to_pylist() for name in ("words", "grams", "numbers")), strict=True):
            if grams is None:
                counts = _numbers(numbers)
                # A word's number is its log probability; those of unknown words are moved out of the way.
                logs = np.log10((counts + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
                words.update(zip(own_words.split(b" "), np.where(counts > 0, logs, logs + UNKNOWN).tolist(), strict=True))
            else:
                keys.append(_numbers(grams, "<u8"))
                values.append(_numbers(numbers, "<f8"))
        keys, values = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        rows, scores, block, size = [], np.zeros(len(texts)), [], 0
        for data in texts["data"]:
            data = data.as_py()
            found = data[:-1].split()
            found.append(b"")
            base = np.fromiter(map(words.__getitem__, found), float, len(found))
            unknown = int((base > 0).sum())
            for own in gram_keys(data, depth):
                block.append((len(rows), own))
                size += len(own)
                if size >= BLOCK_BYTES or len(block) == MOST_TEXTS:
                    scores += summed_values(block, keys, values, len(texts))
                    block, size = [], 0
            rows.append((len(found), len(found) - unknown, len(data), float(np.where(base > 0, base - UNKNOWN, base).sum())))
        if block:
            scores += summed_values(block, keys, values, len(texts))
        numbers = [*(pa.array(x) for x in zip(*rows, strict=True)), pa.array(scores)]
        return pa.table([texts["key"], texts["held_out"], *numbers], names=["key", "held_out", "n_tokens", "n_known", "n_bytes", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out", depth: int = DEPTH) -> DataFrame:
    """Score all documents with models learned from those that are not ``held_out``.

    Returns per document ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training has), ``train_tokens`` (all tokens of training), ``base_score`` (log10
    probability under smoothed word counts), ``score`` (log10 probability under the context tree)
    and ``bits_per_byte``, the tree's code length.

    A null or empty text is only an end. Rows that repeat a key are scored one by one. A null
    ``held_out`` counts as true. Without training documents every bit has probability 1/2.
    """
    kind = docs.schema[key].dataType
    read = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).cast("string").cast("binary").alias("text"))
    chunks = stored(read.mapInArrow(_chunked(depth), CHUNKS_DDL), "context-tree-chunks", "zstd")
    texts = chunks.where("data is not null").select(F.col("chunk").alias("own_chunk"), "key", "held_out", "data")
    words = chunks.where("words is not null").select("part", "chunk", "words", "counts")
    grams = chunks.where("grams is not null").select("part", "chunk", "grams", "counts")

    # A part's rows in one task, one after another; its totals, which have no chunk, first.
    together = lambda rows: rows.repartition("part").sortWithinPartitions("part", "chunk")
    totals = stored(together(words).mapInArrow(_word_totals, "part int, words binary, counts binary, n long, known long"), "context-tree-words")
    n_tokens, n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    counted = together(totals.select("part", F.lit(None).cast("long").alias("chunk"), "words", "counts").unionByName(words)).mapInArrow(_word_counts, ANSWERS)

    totals = stored(together(grams).mapInArrow(_gram_totals, "part int, grams binary, counts binary"), "context-tree-grams")
    short = totals.mapInArrow(_summed(depth), "bit int, node long, total double").groupBy("bit", "node").agg(F.sum("total").alias("total")).toPandas().sort_values(["bit", "node"])
    tops = [(own.node.to_numpy().astype(np.uint64), own.total.to_numpy(float)) for own in (short[short.bit == k] for k in range(9))]
    valued = together(totals.select("part", F.lit(None).cast("long").alias("chunk"), "grams", "counts").unionByName(grams)).mapInArrow(_gram_values(depth, tops), ANSWERS)

    answers = counted.unionByName(valued)
    scored = texts.groupBy("own_chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scored(depth, n_tokens, n_words), "key string, held_out boolean, n_tokens long, n_known long, n_bytes long, base_score double, score double"
    )
    bits = -F.col("score") * math.log2(10) / F.col("n_bytes")
    return scored.select(F.col("key").cast(kind).alias(key), "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte"))
