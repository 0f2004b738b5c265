"""Words and word n-grams of Arrow text columns, found with array operations over many texts.

A word is a run of bytes other than space and the control characters 9 to 13. Words and n-grams
are identified by 64-bit hashes, so two different ones are taken for equal with a chance of
about one in 10^19 per pair compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time. A longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
BASE = 0x9E3779B97F4A7C15 | 1
PRIME, PRIME_BASE = (1 << 31) - 1, 1_220_703_125
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def _prime_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of PRIME_BASE and of its inverse modulo PRIME."""
    tables = []
    for base in (PRIME_BASE, pow(PRIME_BASE, -1, PRIME)):
        powers, n = np.ones(size, np.uint64), 1
        while n < size:  # each step doubles the part that is filled
            more = min(n, size - n)
            powers[n : n + more] = powers[:more] * np.uint64(pow(base, n, PRIME)) % np.uint64(PRIME)
            n += more
        tables.append(powers)
    return tables[0], tables[1]


def prime_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A second, independent hash of each span: a polynomial modulo a prime. Texts can be built
    that agree in ``span_hashes``, whose modulus is a power of two; these tell them apart."""
    up, down = _prime_powers(max(len(data), CHUNK_BYTES) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)] % np.uint64(PRIME), out=sums[1:])
    return (sums[ends] - sums[starts]) % np.uint64(PRIME) * down[starts] % np.uint64(PRIME)


@dataclass
class Words:
    """The words of some texts: byte ranges ``starts`` to ``ends`` in ``data``.

    Text i spans the bytes ``bounds[i]:bounds[i + 1]`` and the words ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """A hash of each word's bytes; ``LOWER_CODES`` ignores the case of A to Z."""
        return span_hashes(self.data, self.starts, self.ends, codes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of the bytes of each span, from running sums of a polynomial over all bytes."""
    up, down = _powers(max(len(data), CHUNK_BYTES) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words of texts that lie one after another in ``data``."""
    inside = IN_WORD[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = bounds[:-1], bounds[1:] - 1
    heads, tails = heads[heads < len(data)], tails[tails >= 0]
    begin[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begin)
    return Words(data, bounds, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds))


def grams(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows that stay within one text, and each one's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total *= GRAM_BASE
        total += hashes[k : len(hashes) - size + 1 + k]
    left = np.repeat(first[1:], np.diff(first))[: len(total)] - np.arange(len(total))
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of each text; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, some texts at a time, as (first row, end row, words)."""
    data, bounds = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        high = min(high, low + 65_000, len(column))
        own = bounds[low : high + 1]
        yield low, high, split_words(data[own[0] : own[-1]], own - own[0])
        low = high
