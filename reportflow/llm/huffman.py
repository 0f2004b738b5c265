"""Canonical, length-limited Huffman codes over arrays of ids."""

from __future__ import annotations

import numpy as np

# Longest code. The decoding table has 2^LIMIT entries.
LIMIT = 18


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """The length of each id's code, none above ``limit``; 0 for ids that never occur.

    Package-merge: in each of ``limit`` rounds the ids, sorted by count, are merged with pairs
    of the previous round's items. Going back down, an id's code is as long as the number of
    rounds in which it is among the items chosen.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes longer than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    items, rounds = single, [np.ones(len(single), bool)]
    for _ in range(limit - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([single, pairs])
        rank = np.argsort(merged, kind="stable")
        rounds.append(rank < len(single))
        items = merged[rank]
    chosen = 2 * len(single) - 2
    for is_single in reversed(rounds):
        own = int(is_single[:chosen].sum())
        lengths[order[:own]] += 1
        chosen = 2 * (min(chosen, len(is_single)) - own)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: in order of length, then id, each is the one before plus one."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    own = lengths[order].astype(np.int64)
    top = int(own.max()) if len(own) else 0
    before = np.concatenate([[0], np.cumsum(1 << (top - own))])[:-1]
    found = np.zeros(len(lengths), np.uint64)
    found[order] = before >> (top - own)
    return found


def encode(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Encode texts of ``sizes`` ids, each from a new byte on.

    Returns the bytes, the first byte of each text (and the end), and the first bit of each id.
    """
    own = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(own)])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.concatenate([[0], np.cumsum(-(-np.diff(ends[cuts]) // 8))])
    bits = ends[:-1] + np.repeat(8 * starts[:-1] - ends[cuts[:-1]], sizes)
    packed = np.zeros(int(starts[-1]) // 4 + 3, np.uint64)
    if len(ids):
        word = bits >> 5
        shifted = words[ids] << (64 - (bits & 31) - own).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
        packed[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return packed.astype(">u4").tobytes()[: int(starts[-1])], starts, bits


def decoding_table(lengths: np.ndarray, limit: int = LIMIT) -> tuple[np.ndarray, np.ndarray]:
    """For each ``limit``-bit window the id whose code it starts with, and that code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = 1 << (limit - lengths[order].astype(np.int64))
    ids = np.repeat(order, span)
    table = np.zeros(1 << limit, np.uint32)
    table[: len(ids)] = ids
    sizes = np.ones(1 << limit, np.uint8)
    sizes[: len(ids)] = np.repeat(lengths[order], span)
    return table, sizes


def decode(data: bytes, starts: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray], limit: int = LIMIT) -> np.ndarray:
    """Decode blocks of ``counts`` ids that start at the bits ``starts``, one after another.

    All blocks advance together, one id each per step, since none depends on another.
    """
    padded = np.frombuffer(data + bytes(12 - len(data) % 4), ">u4").astype(np.uint64)
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order].astype(np.int64), counts[order]
    first = (np.cumsum(counts) - counts)[order]
    found = np.empty(int(counts.sum()), np.uint32)
    for step in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, "left"))
        now = at[:live]
        word = now >> 5
        window = (padded[word] << np.uint64(32)) | padded[word + 1]
        window = (window << (now & 31).astype(np.uint64)) >> np.uint64(64 - limit)
        found[first[:live] + step] = table[0][window]
        now += table[1][window]
    return found
