"""Hard negatives from the tree of split points, against comparing everything."""

import random

import numpy as np
import pytest

from reportflow.llm import hard_negatives
from reportflow.llm.jobs import mined_negatives

ROWS = "vec_id long, embedding array<float>, label int, id long, vector string"


def plain(rows, anchors):
    """Every (anchor, positive, rank, negative, scores) by comparing each anchor with all rows."""
    result = []
    for anchor, label, own in [r for r in rows if r[0] in anchors]:
        scored = sorted((-int(np.dot(own, v)), i, y) for i, y, v in rows)
        for positive, key in [(-s, i) for s, i, y in scored if y == label and i != anchor][:5]:
            window = [(-s, i) for s, i, y in scored if y != label and 80 * positive <= -100 * s <= 100 * positive]
            result += [(anchor, key, n + 1, i, positive, s) for n, (s, i) in enumerate(window[:5])]
    return sorted(result)


@pytest.mark.parametrize("clusters", [1, 12])
def test_equals_comparing_everything(spark, monkeypatch, clusters):
    for name, value in {"SAMPLE_ROWS": 200, "SPLIT_ROWS": 16, "SHARD_ROWS": 60, "ROWS": 32, "QUERIES": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(clusters, 6)) * (4 if clusters > 1 else 0)
    vectors = np.round(centres[draw.integers(0, clusters, 500)] + draw.normal(size=(500, 6)), 1).astype(np.float32) / 4
    vectors[100:260] = vectors[100]  # a large group of equal vectors
    labels = draw.integers(0, 4, 500)
    data = [(i, v.tolist(), int(y), 0, "") for i, (v, y) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1000, None, 1, 0, ""), (1100, [1.0] * 6, None, 0, ""), (1200, [float("nan")] * 6, 1, 0, ""), (1300, [float("inf")] * 6, 1, 0, ""), (1400, [None] * 6, 1, 0, ""), (None, [1.0] * 6, 1, 0, "")]
    random.Random(2).shuffle(data)
    found = mined_negatives(spark.createDataFrame(data + odd, ROWS), every=50)
    result = sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect())
    rows = [(i, y, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, y, *_ in data]
    assert result == plain(rows, set(range(0, 500, 50)))
    assert result


def test_far_leaves_are_left_out():
    draw = np.random.default_rng(4)
    centres = 100 * draw.normal(size=(10, 5))
    vectors = centres[draw.integers(0, 10, 4000)] + draw.normal(size=(4000, 5))
    tree = hard_negatives.plant(vectors[:2000])
    leaf, tree.near, tree.far = tree.assign(vectors)
    lengths = (vectors**2).sum(1)
    tree.lengths = np.array([[lengths[leaf == i].min(initial=np.inf), lengths[leaf == i].max(initial=-np.inf)] for i in range(len(tree.paths))])
    query = vectors[:1]
    scores = vectors @ query[0]
    low = np.sort(scores)[-50:-49]
    kept = [i for i in range(len(tree.paths)) if tree.may_hold(i, lengths[:1], hard_negatives.distances(query, tree.points), low, np.array([np.inf]))[0]]
    assert set(leaf[scores >= low]) <= set(kept)
    assert len(kept) < len(tree.paths) / 2


def test_empty_table_short_vectors_and_repeated_ids(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mined_negatives(empty).count() == 0
    rows = spark.createDataFrame([(0, [1.0, 1.0], 1, 0, ""), (0, [1.0, 1.0], 1, 0, ""), (1, [1.0], 1, 0, ""), (2, [0.9, 0.0], 2, 0, ""), (2, [0.9], 2, 0, "")], ROWS)
    found = mined_negatives(rows).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id, r.positive_score, r.negative_score) for r in found] == [(0, 1, 2, 65536, 58880)] * 2
