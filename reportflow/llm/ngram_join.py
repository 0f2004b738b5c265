"""Similar documents: a join on the Jaccard similarity of word n-gram sets.

The documents and their n-grams form a sparse 0/1 matrix; the overlap of two documents is an
entry of that matrix times its transpose. The product is taken in blocks of n-grams, and only
where a pair can still reach the threshold:

1. Documents with equal sets share one row, so copies never meet each other again.
2. A part of all possible n-grams is counted first. To reach similarity t, a row of n n-grams can
   have at most ``n - ceil(t * n)`` that no other row has. Rows with more of them in that part alone
   have no partner. They are most rows, and only the others go on.
3. Their matrix is cut into blocks of n-grams. Each block counts in which rows an n-gram occurs.
   An n-gram of a single row cannot add to any overlap and is left out. N-grams that occur in
   the same rows, such as those of a passage, become one column with their number as its weight.
4. Each row orders its columns from rare to frequent. To reach similarity t, two rows of which
   one has n n-grams must share one among its first ``n - ceil(t * n) + 1``. Rows whose rare
   n-grams fill that prefix have no partner, and most documents end here.
5. The rest meet on the columns of their prefixes. Each row is first paired with one pivot row
   per column; then only rows that are not yet connected are paired with each other. So a group
   of m near copies costs about m pairs, not m * m.
6. The overlaps of these pairs are added up, first over the prefixes, then over ``PARTS`` blocks
   of columns. After each step a pair is dropped if its overlap so far, with all that its rows
   have left, stays below what their sizes ask for.

No step drops or samples anything else: every pair at or above the threshold ends up in one group.
Rows that share much but are not similar still meet where they share one of their rarest columns,
so a corpus put together from few passages has many pairs to rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.llm.tables import small_batches, stored, unused
from reportflow.llm.words import LOWER_CODES, Words, chunks, grams, mix
from reportflow.operators.graph import components

# Entries of the matrix in one block, and how many a task gathers before it cuts them into blocks.
BLOCK_ENTRIES = 1_000_000
HELD_ENTRIES = 500_000
# Ids of sets that a task remembers to send equal sets only once.
MOST_SEEN = 20_000
# An n-gram in more than this share of the documents skips the counting blocks. At most
# (n-grams per document) / HOT_SHARE of them exist, whatever the number of documents.
HOT_SHARE = 1 / 500
GRAM_BITS = 48
GRAM_BYTES = GRAM_BITS // 8

# Bits per row in the filter of rows that may have a partner, and its greatest size (32 MB). A fuller
# filter lets more rows without partners pass, which later steps rule out.
FILTER_BITS = 12
MOST_FILTER_BITS = 1 << 28
FILTER_SHIFTS = (0, 20)

PROBES = "block int, grams binary, set_ids binary, needed binary, sizes binary"
SHARED = "set_id long, n_shared long, needed long, n_grams long"
PROFILE = "key string, n_grams long, set_id long, hot_gram long, hot_count long"
ENTRIES = "block int, counted boolean, grams binary, set_ids binary, sizes binary, counts binary"
# Blocks of columns over which overlaps are added up.
PARTS = 4
# A column is its id with its weight in the last bits; a heavier one becomes several.
WEIGHT_BITS = 15
MOST_WEIGHT = (1 << WEIGHT_BITS) - 1
ROWS = "set_id long, n_grams long, n_rare long, gram array<long>, position array<long>, " + ", ".join(f"part_{k} array<long>, left_{k} long" for k in range(PARTS))


def gram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams, as (text, n-gram) entries in order, and the set sizes.

    A text with fewer than ``size`` words has one n-gram, its whole word sequence.
    """
    hashes = words.hashes(LOWER_CODES)
    found, at = grams(hashes, words.first, size)
    owner = words.owner()
    texts, found = [owner[at]], [found]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole + hashes[words.first[short] + k])
        texts.append(short)
        found.append(whole)
    texts, found = np.concatenate(texts), np.concatenate(found)
    entries = np.unique((texts.astype(np.uint64) << np.uint64(GRAM_BITS)) | (found >> np.uint64(64 - GRAM_BITS)))
    texts = (entries >> np.uint64(GRAM_BITS)).astype(np.int64)
    return texts, entries & np.uint64((1 << GRAM_BITS) - 1), np.bincount(texts, minlength=len(words.bounds) - 1)


def set_ids(grams_: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An id for each set that depends on its members alone; sets of size 0 get 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams_ + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)), 0).view(np.int64)


def _profile(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document its set's size and id; now and then the n-grams that many sets had."""
        names = ["key", "n_grams", "set_id", "hot_gram", "hot_count"]
        members: list[np.ndarray] = []
        seen: set[int] = set()
        for batch in batches:
            if len(seen) > MOST_SEEN:
                seen = set()
            for low, high, words in chunks(batch.column("text")):
                _, found, n = gram_sets(words, size)
                own = set_ids(found, n)
                ends = np.cumsum(n)
                members += [found[ends[i] - n[i] : ends[i]] for i, x in enumerate(own.tolist()) if n[i] and not (x in seen or seen.add(x))]
                none = pa.nulls(high - low, pa.int64())
                yield pa.record_batch([batch.column("key")[low:high], pa.array(n, pa.int64()), pa.array(own, mask=n == 0), none, none], names=names)
                if sum(map(len, members)) >= 2 * BLOCK_ENTRIES:
                    yield _frequent(members, names)
                    members = []
        if members:
            yield _frequent(members, names)

    return run


def _frequent(members: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """The n-grams that reach half of ``HOT_SHARE`` among some sets, and how many hold them."""
    every = np.sort(np.concatenate(members))
    starts = np.flatnonzero(np.diff(every, prepend=~every[:1]))
    counts = np.diff(starts, append=len(every))
    often = counts >= max(3, len(members) * HOT_SHARE / 2)
    none = pa.nulls(int(often.sum()), pa.int64())
    return pa.record_batch([none.cast(pa.string()), none, none, pa.array(every[starts][often].view(np.int64)), pa.array(counts[often], pa.int64())], names=names)


def _packed(values: np.ndarray) -> np.ndarray:
    """N-grams in six bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES]).view(f"V{GRAM_BYTES}").reshape(-1)


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // GRAM_BYTES, 8), np.uint8)
    wide[:, :GRAM_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, GRAM_BYTES)
    return wide.reshape(-1).view("<u8")


def _by_block(block: np.ndarray, **columns: np.ndarray | None) -> pa.RecordBatch:
    """Arrays of equal length as one row per block, each value in the bytes of its type."""
    order = np.argsort(block, kind="stable")
    block = block[order]
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    cuts = list(zip(starts, [*starts[1:], len(block)], strict=False))  # none if there are no entries
    parts = [pa.array([None if x is None else x[order[a:b]].tobytes() for a, b in cuts], pa.binary()) for x in columns.values()]
    return pa.record_batch([pa.array(block[starts], pa.int32()), *parts], names=["block", *columns])


def _new_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The n-gram sets of some texts at a time, without recent repeats: per entry the text and
    the n-gram, per text the set's size (0 for repeats) and its id."""
    seen: set[int] = set()
    for batch in batches:
        if len(seen) > MOST_SEEN:
            seen = set()
        for _, _, words in chunks(batch.column("text")):
            texts, found, n = gram_sets(words, size)
            own = set_ids(found, n)
            new = np.array([bool(n[i]) and not (x in seen or seen.add(x)) for i, x in enumerate(own.tolist())], bool)
            keep = new[texts]
            yield texts[keep], found[keep], np.where(new, n, 0), own


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the ordered array ``known``, and where."""
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return known[at] == values if len(known) else np.zeros(len(values), bool), at


def _probe_end(percent: int) -> int:
    """The n-grams below this number are counted first: enough of them to tell most rows without a partner."""
    return (1 << GRAM_BITS) // 100 * min(100, 5 + 4 * (100 - percent) // 3)


def _probes(size: int, percent: int, hot: np.ndarray, blocks: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first part of the n-grams with their rows, in blocks. Further blocks tell how many of
        these each row must share with others to have a partner; frequent n-grams are left out."""
        end, held, n_held = _probe_end(percent), [], 0

        def cut() -> Iterator[pa.RecordBatch]:
            found, ids, rows, needed, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            block = (found >> np.uint64(16)) * np.uint64(blocks) // np.uint64((end >> 16) + 1)
            yield _by_block(block.astype(np.int64), grams=found.astype("<u4"), set_ids=ids, needed=None, sizes=None)
            yield _by_block(blocks + _row_block(rows, blocks), grams=None, set_ids=rows, needed=needed, sizes=sizes)

        for texts, found, n, own in _new_sets(batches, size):
            probed = (found < end) & ~_among(found, hot)[0]
            texts, found, new = texts[probed], found[probed], n > 0
            needed = np.bincount(texts, minlength=len(n)) - (n + (-percent * n) // 100)
            held.append((found, own[texts], own[new], needed[new], n[new]))
            n_held += len(found) + int(new.sum())
            if n_held >= HELD_ENTRIES:
                yield from cut()
                held, n_held = [], 0
        if n_held:
            yield from cut()

    return run


def _numbers(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])


def _shared_probes(table: pa.Table) -> pa.Table:
    """Of one block, how many n-grams each row shares with others, or how many it must share."""
    ids = _numbers(table, "set_ids", "<i8")
    if table.column("needed")[0].is_valid:
        return pa.table([ids, np.zeros(len(ids), np.int64), _numbers(table, "needed", "<i8"), _numbers(table, "sizes", "<i8")], names=["set_id", "n_shared", "needed", "n_grams"])
    found = _numbers(table, "grams", "<u4")
    order = np.argsort(found)
    again = np.zeros(len(found) + 1, bool)
    again[1:-1] = np.diff(found[order]) == 0
    order = order[again[1:] | again[:-1]]
    found, ids = found[order], ids[order]
    order = np.lexsort((ids, found))
    found, ids = found[order], ids[order]
    next_gram = np.diff(found, prepend=~found[:1]) != 0
    first = np.flatnonzero(next_gram | (np.diff(ids, prepend=~ids[:1]) != 0))
    starts = np.flatnonzero(next_gram[first])
    counts = np.diff(starts, append=len(first))
    ids, n = np.unique(ids[first][np.repeat(counts, counts) > 1], return_counts=True)
    none = pa.nulls(len(ids), pa.int64())
    return pa.table([pa.array(ids), pa.array(n, pa.int64()), none, none], names=["set_id", "n_shared", "needed", "n_grams"])


def _filter(rows: DataFrame, n_rows: int) -> np.ndarray:
    """A Bloom filter of the rows' ids, with two bits for each."""
    words = min(MOST_FILTER_BITS, FILTER_BITS * n_rows) // 64 + 1
    spots = rows.select(F.explode(F.array(*(F.pmod(F.shiftright("set_id", k), F.lit(64 * words)) for k in FILTER_SHIFTS))).alias("spot"))
    filled = spots.groupBy(F.expr("spot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(spot % 64)))").alias("bits")).toArrow()
    bits = np.zeros(words, np.int64)
    bits[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return bits


def _passes(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each id may be in the filter."""
    spots = [(ids >> k) % (64 * len(bits)) for k in FILTER_SHIFTS]
    return np.logical_and.reduce([bits[x >> 6] >> (x & 63) & 1 == 1 for x in spots])


def _cut(block: np.ndarray, grams_: np.ndarray, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray | None, counted: bool) -> pa.RecordBatch:
    """Entries of the matrix as one row per block."""
    cut = _by_block(block, grams=_packed(grams_), set_ids=ids.astype("<i8"), sizes=sizes.astype("<i4"), counts=counts.astype("<i4") if counted else None)
    return cut.add_column(1, "counted", pa.array([counted] * cut.num_rows, pa.bool_()))


def _entries(size: int, hot: np.ndarray, hot_counts: np.ndarray, blocks: int, chosen: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The matrix of the rows that pass the filter ``chosen``, cut into blocks of n-grams;
        frequent n-grams go straight to their rows."""
        held, n_held = [], 0

        def cut() -> Iterator[pa.RecordBatch]:
            found, ids, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            known, at = _among(found, hot)
            rest = ~known
            yield _cut(((found[rest] >> np.uint64(16)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), found[rest], ids[rest], sizes[rest], None, False)
            if known.any():
                yield _cut(_row_block(ids[known], blocks), found[known] & ~np.uint64(1), ids[known], sizes[known], hot_counts[at[known]], True)

        for texts, found, n, own in _new_sets(batches, size):
            keep = _passes(own, chosen)[texts]
            texts, found = texts[keep], found[keep]
            held.append((found, own[texts], n[texts]))
            n_held += len(found)
            if n_held >= HELD_ENTRIES:
                yield from cut()
                held, n_held = [], 0
        if n_held:
            yield from cut()

    return run


def _row_block(ids: np.ndarray, blocks: int) -> np.ndarray:
    """The block of rows that a set belongs to."""
    return ((ids.view(np.uint64) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
    return np.concatenate([_unpacked(x) for x in table.column("grams").to_pylist()]), read("set_ids", "<i8"), read("sizes", "<i4")


def _shared_entries(blocks: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Of one block of n-grams, those that at least two rows hold, with their row counts.

        Each is named by the rows that hold it, as an odd number; frequent n-grams have even ones.
        """
        if table.column("counted")[0].as_py():
            return table
        found, ids, sizes = _columns(table)
        order = np.argsort(found)
        again = np.zeros(len(found) + 1, bool)
        again[1:-1] = np.diff(found[order]) == 0
        order = order[again[1:] | again[:-1]]
        found, ids, sizes = found[order], ids[order], sizes[order]
        order = np.lexsort((ids, found))
        found, ids, sizes = found[order], ids[order], sizes[order]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:] != found[:-1]) | (ids[1:] != ids[:-1])
        found, ids, sizes = found[first], ids[first], sizes[first]
        starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
        counts = np.diff(starts, append=len(found))
        holders = mix(np.add.reduceat(mix(ids.view(np.uint64)), starts) + counts.astype(np.uint64)) if len(starts) else found
        found = np.repeat(holders >> np.uint64(64 - GRAM_BITS) | np.uint64(1), counts)
        counts = np.repeat(counts, counts)
        keep = counts > 1
        return pa.Table.from_batches([_cut(_row_block(ids[keep], blocks), found[keep], ids[keep], sizes[keep], counts[keep], True)])

    return run


def _weighed(found: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns with their weights: which of ``found`` each belongs to, its code and its weight."""
    weights = np.where(found & np.uint64(1), repeats, 1)  # a frequent n-gram repeats if several tasks sent it
    pieces = -(-weights // MOST_WEIGHT)
    at = np.repeat(np.arange(len(found)), pieces)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    weights = np.minimum(weights[at] - nth * MOST_WEIGHT, MOST_WEIGHT)
    later = mix(found[at] + (nth.astype(np.uint64) << np.uint64(GRAM_BITS))) >> np.uint64(64 - GRAM_BITS)
    names = np.where(nth > 0, later, found[at])
    return at, (names << np.uint64(WEIGHT_BITS) | weights.astype(np.uint64)).view(np.int64), weights


def _active_rows(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        """Of one block of rows, those that may have a partner, with their columns."""
        found, ids, sizes = _columns(table)
        counts = np.concatenate([np.frombuffer(x, "<i4") for x in table.column("counts").to_pylist()])
        order = np.lexsort((found, counts, ids))
        found, ids, sizes = found[order], ids[order], sizes[order]
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (ids[1:] != ids[:-1]) | (found[1:] != found[:-1])
        first = np.flatnonzero(fresh)
        at, codes, weights = _weighed(found[first], np.diff(first, append=len(ids)))
        ids, sizes = ids[first][at], sizes[first][at].astype(np.int64)
        starts = np.flatnonzero(np.diff(ids, prepend=~ids[:1]))
        row = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(ids)))
        n, before = sizes[starts], np.cumsum(weights) - weights
        rare = n - np.add.reduceat(weights, starts)
        position = before - before[starts][row] + rare[row]
        prefix = n + (-percent * n) // 100 + 1
        active = rare < prefix

        def lists(values: np.ndarray, chosen: np.ndarray) -> pa.Array:
            chosen = chosen & active[row]
            ends = np.cumsum(np.bincount(row[chosen], minlength=len(n))[active])
            return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(values[chosen]))

        early = position < prefix[row]
        columns = {"set_id": ids[starts][active], "n_grams": n[active], "n_rare": rare[active], "gram": lists(codes, early), "position": lists(position, early)}
        part = (codes >> (WEIGHT_BITS + 1)) % PARTS
        for k in range(PARTS):
            columns[f"part_{k}"] = lists(codes, part == k)
            columns[f"left_{k}"] = np.bincount(row, weights * (part > k), minlength=len(n))[active].astype(np.int64)
        return pa.table(columns)

    return run


def _enough(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with that many members between them are similar at this overlap."""
    return overlap * (100 + percent) >= percent * sizes


def _reachable(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` can be similar if they share nothing before this column."""
    room = F.least(F.col("a.n_grams") - F.col("a.position"), F.col("b.n_grams") - F.col("b.position"))
    return _enough(room, F.col("a.n_grams") + F.col("b.n_grams"), percent)


def _weight(code: Column) -> Column:
    return code.bitwiseAND(F.lit(MOST_WEIGHT).cast("long"))


def _links(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose overlap, added up block by block, reaches the threshold."""
    pairs = pairs.select("src", "dst", F.lit(0).cast("long").alias("overlap"))
    for k in range(PARTS):
        side = lambda key, mark: rows.select(F.col("set_id").alias(key), F.col("n_grams").alias(f"n_{mark}"), F.col(f"part_{k}").alias(f"part_{mark}"), F.col(f"left_{k}").alias(f"left_{mark}"))
        ends = [("src", "a"), ("dst", "b")]
        for key, mark in ends if k % 2 == 0 else ends[::-1]:  # the rows that a block ends with are where the next one begins
            pairs = pairs.join(side(key, mark), key)
        shared = F.aggregate(F.array_intersect("part_a", "part_b"), F.lit(0).cast("long"), lambda total, code: total + _weight(code))
        pairs = pairs.withColumn("overlap", F.col("overlap") + shared)
        pairs = pairs.where(_enough(F.col("overlap") + F.least("left_a", "left_b"), F.col("n_a") + F.col("n_b"), percent)).select("src", "dst", "overlap")
    return pairs.select("src", "dst")


def _unconnected(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows from different groups that may be similar by their prefixes.

    Each column that both hold there is counted once: from a row outside the group of the
    column's pivot, and if both are outside, from the smaller one.
    """
    a_first = F.col("a.set_id") < F.col("b.set_id")
    ends = lambda side: F.struct(F.col(f"{side}.set_id").alias("id"), F.col(f"{side}.n_grams").alias("n"), (F.col(f"{side}.n_grams") - F.col(f"{side}.position") - _weight(F.col("gram"))).alias("left"))
    met = (
        placed.where("outside").alias("a").join(placed.alias("b"), "gram")
        .where((F.col("a.rep") != F.col("b.rep")) & (~F.col("b.outside") | a_first) & _reachable(percent))
        .select("gram", F.when(a_first, ends("a")).otherwise(ends("b")).alias("s"), F.when(a_first, ends("b")).otherwise(ends("a")).alias("d"))
    )
    sums = met.groupBy(F.col("s.id").alias("src"), F.col("d.id").alias("dst")).agg(
        F.sum(_weight(F.col("gram"))).alias("overlap"), F.max(F.col("s.n") + F.col("d.n")).alias("sizes"), F.min("s.left").alias("left_s"), F.min("d.left").alias("left_d")
    )
    return sums.where(_enough(F.col("overlap") + F.least("left_s", "left_d"), F.col("sizes"), percent)).select("src", "dst")


def similar_rows(rows: DataFrame, percent: int) -> DataFrame:
    """Connect rows at or above the threshold: ``node`` and ``rep``, one row per connected set."""
    entries = rows.select("set_id", "n_grams", "n_rare", F.inline(F.arrays_zip("gram", "position")))
    central = F.struct((F.col("n_rare") / F.col("n_grams")).alias("rare"), "set_id", "n_grams", "position")
    pivots = entries.groupBy("gram").agg(F.min(central).alias("pivot"), F.count("*").alias("n")).where("n > 1").select("gram", "pivot.*")
    pivots = stored(pivots.drop("rare"), "ngram-pivots")
    near = (
        entries.alias("a").join(pivots.alias("b"), "gram")
        .where((F.col("a.set_id") != F.col("b.set_id")) & _reachable(percent))
        .select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst")).distinct()
    )
    links = stored(_links(near, rows, percent), "ngram-links")
    groups = stored(components(links), "ngram-groups")

    rep = groups.withColumnRenamed("node", "set_id")
    pivot_rep = pivots.join(rep, "set_id", "left").select("gram", F.coalesce("rep", "set_id").alias("pivot_rep"))
    placed = entries.drop("n_rare").join(rep, "set_id", "left").withColumn("rep", F.coalesce("rep", "set_id")).join(pivot_rep, "gram")
    placed = stored(placed.withColumn("outside", F.col("rep") != F.col("pivot_rep")).drop("pivot_rep"), "ngram-entries")
    rest = stored(_unconnected(placed, percent), "ngram-pairs")
    more = stored(_links(rest, rows, percent), "ngram-links")
    return groups if more.isEmpty() else stored(components(links.unionByName(more)), "ngram-groups")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns, per input row, the key, ``n_grams`` (the size of its set) and ``group_key``, the
    smallest key in its group. A to Z count as lower case. A text of fewer words than ``size``
    has its whole word sequence as its only n-gram. A null text or one without words has an
    empty set and is a group of its own. Rows that repeat a key stay separate rows; a row whose
    key is null takes part in its group, but never names it unless all keys there are null.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType
    read = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))
    with small_batches(spark):
        profile = stored(read.mapInArrow(_profile(size), PROFILE), "ngram-profile")
    of_docs = profile.where("hot_gram is null").select(F.col("key").cast(kind).alias(key), "n_grams", "set_id")
    total, n_docs = of_docs.agg(F.coalesce(F.sum("n_grams"), F.lit(0)), F.count("*")).first()
    hot = profile.where("hot_gram is not null").groupBy("hot_gram").agg(F.sum("hot_count").alias("n")).where(F.col("n") > HOT_SHARE * n_docs)
    hot = sorted((r.hot_gram, r.n) for r in hot.collect())
    hot_grams, hot_counts = np.array([g for g, _ in hot], np.uint64), np.array([n for _, n in hot], np.int64)

    n_blocks = lambda entries: max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-entries // BLOCK_ENTRIES))
    probes = read.select("text").mapInArrow(_probes(size, percent, hot_grams, n_blocks(total * _probe_end(percent) >> GRAM_BITS)), PROBES)
    shared = probes.groupBy("block").applyInArrow(_shared_probes, SHARED)
    shared = shared.groupBy("set_id").agg(F.sum("n_shared").alias("n_shared"), F.max("needed").alias("needed"), F.max("n_grams").alias("n_grams"))
    with small_batches(spark):
        likely = stored(shared.where("n_shared >= needed").select("set_id", "n_grams"), "ngram-likely")
    n_likely, total = likely.agg(F.count("*"), F.coalesce(F.sum("n_grams"), F.lit(0))).first()

    blocks = n_blocks(total)
    entries = read.select("text").mapInArrow(_entries(size, hot_grams, hot_counts, blocks, _filter(likely, n_likely)), ENTRIES)
    shared = entries.groupBy("counted", "block").applyInArrow(_shared_entries(blocks), ENTRIES)
    with small_batches(spark):
        rows = stored(shared.groupBy("block").applyInArrow(_active_rows(percent), ROWS), "ngram-rows")
    groups = similar_rows(rows, percent)

    sets = of_docs.where("set_id is not null").groupBy("set_id").agg(F.min(key).alias("least"))
    of_sets = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("rep", F.coalesce("rep", "set_id"))
    of_sets = stored(of_sets, "ngram-sets")
    least = of_sets.groupBy("rep").agg(F.min("least").alias("group_key"), F.count("*").alias("n")).where("n > 1").drop("n")
    named = stored(of_sets.join(least, "rep", "left").select("set_id", F.coalesce("group_key", "least").alias("group_key")), "ngram-names")
    return of_docs.join(named, "set_id", "left").select(key, "n_grams", F.coalesce("group_key", F.col(key)).alias("group_key"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar documents, with its own columns.

    Rows are told apart by a hash of key and text, and the smallest hash in a group stays. Rows
    that agree in key and text are one document and leave one row. Documents without words stay.
    """
    own = F.xxhash64(F.col(key).cast("string"), F.col(text))
    groups = similar_documents(docs.select(own.alias("row"), F.col(text).alias("text")), "row", "text", size, percent)
    groups = groups.groupBy("row").agg(F.min("group_key").alias("first"), F.count("*").alias("n"))
    marked = stored(groups.where("row != first or n > 1"), "ngram-drops")
    name = unused(docs, "_row")
    kept = docs.withColumn(name, own).join(marked.select(F.col("row").alias(name)), name, "left_anti").drop(name)
    again = docs.withColumn(name, own).join(marked.where("row = first").select(F.col("row").alias(name)), name, "left_semi")
    return kept.unionByName(again.dropDuplicates([name]).drop(name)).select(docs.columns)
