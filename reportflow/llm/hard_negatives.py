"""Hard negatives for training embeddings: rows of other labels that score almost as high as a positive.

The vectors are indexed by a multiway tree. Each inner node has up to ``WAYS`` split points, and a
row belongs to the nearest one, so hyperplanes part the children. For every split point the node
stores the least and greatest distance to the rows of each child. A search looks for scores within a
window, which is a ring around the query; by the triangle inequality a child can be left out as
soon as, seen from any split point, its rows' distances and the ring do not meet. Every row of the
leaves that remain is compared, so results are exact.

The split points come from a bounded sample; all rows are indexed. Rows of neighbouring leaves form
shards, large leaves are cut into several, and a query is sent to the shards it cannot leave out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reportflow.llm.tables import stored

WAYS = 8
# Rows that the split points are chosen from, and the fewest of them in a node that is split.
SAMPLE_ROWS = 8_192
SPLIT_ROWS = 128
SHARD_ROWS = 1 << 18
# Rows and queries compared at a time.
ROWS, QUERIES = 4_096, 512

VECTORS = "id long, label long, vector binary"
QUESTION = "anchor long, positive long, label long, low double, high double, vector binary"


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and all of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Tree:
    """Split points (``points``), the nodes that use them, and what is known of all rows.

    ``nodes`` has for each inner node its first point and, per child, an inner node or ~leaf.
    ``paths`` has for each leaf its (node, child) steps. ``near[point, child]`` and ``far`` are the
    distances from a point to the rows of a child of its node; ``lengths`` the least and greatest
    squared length of each leaf's rows.
    """

    points: np.ndarray
    nodes: list[tuple[int, list[int]]] = field(default_factory=list)
    paths: list[list[tuple[int, int]]] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    lengths: np.ndarray | None = None

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of each row, and the least and greatest distances seen on the way there."""
        leaf = np.zeros(len(vectors), np.int64)
        near, far = np.full((len(self.points), WAYS), np.inf), np.full((len(self.points), WAYS), -np.inf)
        waiting = [(0, np.arange(len(vectors)))] if self.nodes else []
        while waiting:
            node, rows = waiting.pop()
            first, children = self.nodes[node]
            to_points = distances(vectors[rows], self.points[first : first + len(children)])
            nearest = to_points.argmin(1)
            for child, below in enumerate(children):
                own = nearest == child
                if own.any():
                    near[first : first + len(children), child] = to_points[own].min(0)
                    far[first : first + len(children), child] = to_points[own].max(0)
                    if below < 0:
                        leaf[rows[own]] = ~below
                    else:
                        waiting.append((below, rows[own]))
        return leaf, near, far

    def may_hold(self, leaf: int, lengths: np.ndarray, to_points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For which queries the leaf may have rows that score from ``low`` to ``high``.

        ``lengths`` are the squared lengths of the queries, ``to_points`` their distances to all
        split points. The slack covers rounding.
        """
        least, greatest = self.lengths[leaf]
        outer = lengths + greatest - 2 * low
        slack = 1e-6 * (1 + lengths + greatest)
        inner, outer = np.sqrt(np.maximum(lengths + least - 2 * high - slack, 0)), np.sqrt(np.maximum(outer + slack, 0))
        kept = (lengths + greatest - 2 * low + slack >= 0) & (least <= greatest)
        slack = 1e-6 * (1 + np.sqrt(lengths + greatest))
        for node, child in self.paths[leaf]:
            first, children = self.nodes[node]
            own = slice(first, first + len(children))
            seen = to_points[:, own]
            ring_near = np.maximum(seen - outer[:, None], inner[:, None] - seen) - slack[:, None]
            ring_far = seen + outer[:, None] + slack[:, None]
            kept &= ((self.near[own, child] <= ring_far) & (self.far[own, child] >= ring_near)).all(1)
        return kept


def plant(sample: np.ndarray) -> Tree:
    """Choose split points from a sample: in each node the first row, then always the row farthest
    from those chosen. A node whose rows are all equal stays a leaf."""
    tree, points = Tree(sample[:0]), []

    def grow(rows: np.ndarray, path: list[tuple[int, int]]) -> int:
        chosen = [0]
        if len(rows) >= SPLIT_ROWS:
            apart = distances(rows, rows[:1])[:, 0]
            while len(chosen) < WAYS and apart.max() > 0:
                chosen.append(int(apart.argmax()))
                apart = np.minimum(apart, distances(rows, rows[chosen[-1:]])[:, 0])
                apart[chosen] = 0
        if len(chosen) == 1:
            tree.paths.append(path)
            return ~(len(tree.paths) - 1)
        node, first = len(tree.nodes), sum(len(p) for p in points)
        points.append(rows[chosen])
        tree.nodes.append((first, [0] * len(chosen)))
        nearest = distances(rows, rows[chosen]).argmin(1)
        tree.nodes[node] = (first, [grow(rows[nearest == child], [*path, (node, child)]) for child in range(len(chosen))])
        return node

    grow(sample, [])
    if points:
        tree.points = np.concatenate(points)
    return tree


def _indexed(tree: Tree, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with its leaf; then what the task saw: the extremes per point and child
        (``slot`` from 0) and per leaf the lengths and the number of rows (``slot`` below 0)."""
        near, far = np.full((len(tree.points), WAYS), np.inf), np.full((len(tree.points), WAYS), -np.inf)
        least, greatest, counts = np.full(len(tree.paths), np.inf), np.full(len(tree.paths), -np.inf), np.zeros(len(tree.paths), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), size)
                leaf, own_near, own_far = tree.assign(vectors)
                near, far = np.minimum(near, own_near), np.maximum(far, own_far)
                lengths = (vectors * vectors).sum(1)
                np.minimum.at(least, leaf, lengths)
                np.maximum.at(greatest, leaf, lengths)
                counts += np.bincount(leaf, minlength=len(counts))
                yield _rows(INDEX, leaf=leaf, id=batch.column("id"), label=batch.column("label"), vector=batch.column("vector"))
        slots = np.flatnonzero(near.ravel() <= far.ravel())
        yield _rows(INDEX, slot=slots, least=near.ravel()[slots], greatest=far.ravel()[slots], n=np.zeros(len(slots), np.int64))
        leaves = np.flatnonzero(counts)
        yield _rows(INDEX, slot=~leaves, least=least[leaves], greatest=greatest[leaves], n=counts[leaves])

    return run


INDEX = pa.schema([("leaf", pa.int64()), ("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()), ("slot", pa.int64()), ("least", pa.float64()), ("greatest", pa.float64()), ("n", pa.int64())])
INDEX_DDL = "leaf long, id long, label long, vector binary, slot long, least double, greatest double, n long"


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    own = lambda f: columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
    return pa.record_batch([own(f) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


@dataclass
class Index:
    """All rows with their leaves and shards, the tree, and the sample it grew from."""

    rows: DataFrame
    tree: Tree
    size: int
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, labels, vectors
    shards: list[tuple[int, int]]  # per leaf its first shard and number of shards


def build_index(vectors: DataFrame, size: int) -> Index:
    """Index rows of ``VECTORS`` whose vectors have ``size`` numbers (8 bytes each)."""
    sample = vectors.orderBy(F.xxhash64("id"), "id", "label", "vector").limit(SAMPLE_ROWS).toArrow()
    points = _matrix(sample["vector"], size)
    tree = plant(points)
    indexed = stored(vectors.mapInArrow(_indexed(tree, size), INDEX_DDL), "vector-index")
    near, far = np.full(len(tree.points) * WAYS, np.inf), np.full(len(tree.points) * WAYS, -np.inf)
    tree.lengths = np.tile([np.inf, -np.inf], (len(tree.paths), 1))
    counts = np.zeros(len(tree.paths), np.int64)
    for r in indexed.where("slot is not null").groupBy("slot").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("n").alias("n")).collect():
        if r.slot >= 0:
            near[r.slot], far[r.slot] = r.least, r.greatest
        else:
            tree.lengths[~r.slot], counts[~r.slot] = (r.least, r.greatest), r.n
    tree.near, tree.far = near.reshape(-1, WAYS), far.reshape(-1, WAYS)

    shards, held, shard = [], 0, 0
    for n in counts.tolist():
        if held and held + n > SHARD_ROWS:
            held, shard = 0, shard + 1
        parts = max(1, -(-n // SHARD_ROWS))
        shards.append((shard, parts))
        held, shard = (held + n, shard) if parts == 1 else (0, shard + parts)
    first, parts = (F.array(*[F.lit(s[i]) for s in shards])[F.col("leaf")] for i in range(2))
    rows = indexed.where("leaf is not null").select("leaf", "id", "label", "vector").withColumn("shard", first + F.pmod(F.xxhash64("id", "vector"), parts))
    return Index(rows, tree, size, (sample["id"].to_numpy(), sample["label"].to_numpy(), points), shards)


def _wanted(same: bool, anchors: np.ndarray, labels: np.ndarray, ids: np.ndarray, row_labels: np.ndarray) -> np.ndarray:
    """Which rows a query may return: other rows of its label, or rows of other labels."""
    equal = labels[:, None] == row_labels
    return equal & (anchors[:, None] != ids) if same else ~equal


def _best(found: list[tuple[np.ndarray, ...]], most: int) -> tuple[np.ndarray, ...]:
    """Of (query, id, score) the first ``most`` per query: higher scores, then smaller ids."""
    query, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return query[nth < most], ids[nth < most], scores[nth < most]


def _raised(low: np.ndarray, best: tuple[np.ndarray, ...], most: int) -> np.ndarray:
    """The least score that can still enter: that of the last of ``most`` found."""
    query, _, scores = best
    last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == most - 1)
    low = low.copy()
    low[query[last]] = np.maximum(low[query[last]], scores[last])
    return low


def _compared(questions: tuple[np.ndarray, ...], rows: tuple[np.ndarray, ...], at: np.ndarray, low: np.ndarray, same: bool) -> tuple[np.ndarray, ...]:
    """(query, id, score) of all rows in the windows of the queries ``at``."""
    anchors, labels, _, high, vectors = questions
    ids, row_labels, row_vectors = rows
    scores = vectors[at] @ row_vectors.T
    query, row = np.nonzero((scores >= low[at, None]) & (scores <= high[at, None]) & _wanted(same, anchors[at], labels[at], ids, row_labels))
    return at[query], ids[row], scores[query, row]


def _questions(table: pa.Table | pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    return (*(table[name].to_numpy() for name in ("anchor", "label", "low", "high")), _matrix(table["vector"], size))


def _routed(index: Index, most: int, same: bool) -> Callable:
    tree, size, sample, shards = index.tree, index.size, index.sample, index.shards

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query for every shard that may hold results, its window narrowed by the sample."""
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                questions, every = _questions(part, size), np.arange(part.num_rows)
                low, best = questions[2], [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
                for first in range(0, len(sample[0]), ROWS):
                    rows = tuple(x[first : first + ROWS] for x in sample)
                    best = [_best([*best, _compared(questions, rows, every, low, same)], most)]
                    low = _raised(low, best[0], most)
                lengths, to_points = (questions[4] ** 2).sum(1), distances(questions[4], tree.points)
                wanted: dict[int, np.ndarray] = {}
                for leaf, (shard, parts) in enumerate(shards):
                    kept = tree.may_hold(leaf, lengths, to_points, low, questions[3])
                    for own in range(shard, shard + parts):
                        wanted[own] = wanted.get(own, False) | kept
                for shard, kept in wanted.items():
                    at = pa.array(np.flatnonzero(kept))
                    columns = {name: part.column(name).take(at) for name in part.schema.names} | {"low": pa.array(low[kept])}
                    yield pa.record_batch([pa.array(np.full(len(at), shard)), *columns.values()], names=["shard", *columns])

    return run


FOUND = "anchor long, positive long, label long, vector binary, id long, score double"


def _searched(tree: Tree, size: int, most: int, same: bool) -> Callable:
    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """The best rows of one shard for each of its queries, leaf by leaf."""
        order = np.lexsort((rows["id"].to_numpy(), rows["leaf"].to_numpy()))
        rows = rows.take(order)
        leaves, all_rows = rows["leaf"].to_numpy(), (rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], size))
        found = [[], [], []]
        for start in range(0, asked.num_rows, QUERIES):
            questions = _questions(asked.slice(start, QUERIES), size)
            low, best = questions[2], (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            lengths, to_points = (questions[4] ** 2).sum(1), distances(questions[4], tree.points)
            for leaf in np.unique(leaves).tolist():
                first, end = np.searchsorted(leaves, [leaf, leaf + 1])
                for cut in range(first, end, ROWS):
                    at = np.flatnonzero(tree.may_hold(leaf, lengths, to_points, low, questions[3]))
                    if len(at):
                        own = tuple(x[cut : min(end, cut + ROWS)] for x in all_rows)
                        best = _best([best, _compared(questions, own, at, low, same)], most)
                        low = _raised(low, best, most)
            for part, new in zip(found, (best[0] + start, *best[1:]), strict=True):
                part.append(new)
        query, ids, scores = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in found)
        own = asked.select(["anchor", "positive", "label", "vector"]).take(pa.array(query, pa.int64()))
        return own.append_column("id", pa.array(ids, pa.int64())).append_column("score", pa.array(scores, pa.float64()))

    return run


def search(index: Index, questions: DataFrame, most: int, same: bool) -> DataFrame:
    """For each query the first ``most`` rows that score from ``low`` to ``high``: other rows of its
    label (``same``), or rows of other labels. Adds ``id``, ``score`` and ``rank``."""
    routed = questions.mapInArrow(_routed(index, most, same), f"shard long, {QUESTION}")
    found = index.rows.groupBy("shard").cogroup(routed.groupBy("shard")).applyInArrow(_searched(index.tree, index.size, most, same), FOUND)
    first = W.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Mine negatives for each pair of an anchor and one of its positives.

    ``vectors`` has ``id``, ``label`` and ``vector`` (an array of whole numbers); ``anchors`` has the
    ids of the rows to mine for. The score is the inner product. An anchor's positives are the first
    ``positives`` other rows of its label. A pair's negatives are the first ``negatives`` rows of
    other labels that score at least ``least_percent`` of the positive's score and not more than it.
    Higher scores come first, then smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part. A shorter vector counts as filled
    up with zeros. Rows that repeat an id can each be a result; as an anchor the id is used once,
    with its greatest label and vector, and none of its rows is its positive. Scores are exact below 2^53.
    """
    known = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    size = known.agg(F.max(F.size("vector"))).first()[0] or 1
    pack = lambda batches: (
        pa.record_batch([b.column("id"), b.column("label"), pa.array([np.asarray(v, "<f8").tobytes().ljust(8 * size, b"\0") for v in b.column("vector").to_numpy(zero_copy_only=False)], pa.binary())], names=["id", "label", "vector"])
        for b in batches
    )
    packed = stored(known.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(pack, VECTORS), "vectors")
    index = build_index(packed, size)
    own = packed.join(anchors.select(F.col("id").cast("long")).distinct(), "id").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
    everything = [F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high")]
    asked = own.select(F.col("id").alias("anchor"), F.lit(0).cast("long").alias("positive"), "row.label", *everything, "row.vector")
    pairs = stored(search(index, asked, positives, True), "positives")
    score = F.col("score")
    # Two equal positives (a repeated id) are told apart by their rank.
    asked = pairs.select("anchor", F.col("rank").cast("long").alias("positive"), "label", (score * least_percent / 100).alias("low"), score.alias("high"), "vector")
    found = search(index, asked.where(F.col("high") >= 0), negatives, False)
    pairs = pairs.select("anchor", F.col("rank").cast("long").alias("positive"), F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    return found.select("anchor", "positive", "rank", F.col("id").alias("negative_id"), F.col("score").cast("long").alias("negative_score")).join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
