"""URL rules as one bit-parallel automaton.

Each rule is a glob over a canonical URL. All globs are packed, one bit per character, into a
row of 64-bit masks, and one pass over a URL moves every glob along at once (the Shift-And
method). URLs of a batch advance together, one character position at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.llm.words import text_bytes

ALLOW, BLOCK = "allow", "block"
ONE = np.uint64(1)
# URLs that advance together.
LANES = 4096


@dataclass(frozen=True)
class Rule:
    """Applies to a host and all its subdomains, for paths that start with ``path``.

    A ``*`` in ``path`` stands for any characters, also none.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def literal(self) -> bytes:
        """What the glob ``*.host/path*`` has between its stars; a newline parts host and path."""
        return f".{self.host}\n{self.path}".encode()


class Automaton:
    """All rules side by side. Bit i stands for "the first i characters of the globs matched"."""

    def __init__(self, rules: list[Rule]):
        parts = [rule.literal.split(b"*") for rule in rules]
        sizes = np.array([sum(map(len, x)) + 1 for x in parts], np.int64)
        begins = np.cumsum(sizes) - sizes
        self.words = max(1, -(-int(sizes.sum()) // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.ends = begins + sizes - 1
        for texts, bit in zip(parts, begins.tolist(), strict=True):
            self._set(self.start, bit)
            for byte in set(range(256)) - {10}:
                self._set(self.stay[byte], bit)  # the star before the host stays within the host
            for text in texts:
                for byte in text:
                    bit += 1
                    self._set(self.step[byte], bit)
                for byte in range(256):
                    self._set(self.stay[byte], bit)  # a star in or after the path takes anything

    @staticmethod
    def _set(mask: np.ndarray, bit: int) -> None:
        mask[bit // 64] |= ONE << np.uint64(bit % 64)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each URL and rule, whether the rule's glob matches the whole URL."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        starts, sizes = starts[order], (ends - starts)[order]
        state = np.tile(self.start, (len(starts), 1))
        for k in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -k, "left"))
            now = state[:live]
            byte = data[starts[:live] + k]
            moved = now << ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(starts), len(self.ends)), bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & ONE
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing columns so named.

    Of the rules that match, the one with the longest name decides; among equally long ones a
    blocking rule goes first, then the earlier in the list. Where none matches, ``rule`` is null
    and ``verdict`` is ``default``. A null URL, or one without ``://``, has an empty host and
    path, which no rule matches. Rules match whole URLs of any length.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != BLOCK))
    automaton = Automaton(ranked)
    names = pa.array([r.name for r in ranked] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("_canonical"))
            best = np.full(batch.num_rows, len(ranked))
            for low in range(0, batch.num_rows if ranked else 0, LANES):
                part = bounds[low : low + LANES + 1]
                found = automaton.match(data, part[:-1], part[1:])
                best[low : low + LANES] = np.where(found.any(1), found.argmax(1), len(ranked))
            kept = batch.drop_columns(["_canonical"])
            yield pa.record_batch([*kept.columns, names.take(pa.array(best)), verdicts.take(pa.array(best))], names=[*kept.schema.names, "rule", "verdict"])

    host, path = url_parts(F.col(url).cast("string"))
    clean = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict", "_canonical")
    schema = clean.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema
    # A newline ends the host. One inside a host is replaced, since no rule's host holds one.
    canonical = F.concat(F.lit("."), F.translate("host", "\n", "\t"), F.lit("\n"), "path")
    return clean.withColumn("_canonical", canonical).mapInArrow(run, schema)
