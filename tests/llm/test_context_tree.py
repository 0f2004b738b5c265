"""The byte-level context tree against a plain recursive one, and what it is good for."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportflow.llm import context_tree
from reportflow.llm.jobs import text_probabilities

DOCS = "doc_id long, text string, held_out boolean, chunk string, n int"


class PlainTree:
    """Context-tree weighting by recursion, one tree for each beginning of a byte's bits."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.children = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, start, bit in self.steps(text):
                for n in range(depth + 1):
                    self.counts[context[:n], start][bit] += 1
                    if n:
                        self.children[context[: n - 1], start].add(context[:n])

    def steps(self, text):
        data = b"\xff" * self.depth + b" ".join((text or "").encode().lower().split()) + b"\xff"
        for at in range(self.depth, len(data)):
            bits = f"{data[at]:08b}"
            for k in range(8):
                yield data[at - self.depth : at][::-1], bits[:k], int(bits[k])

    def alone(self, node):
        zeros, ones = self.counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def weight(self, context, start):
        alone = self.alone((context, start))
        if len(context) == self.depth:
            return alone
        return np.logaddexp(alone, sum(self.weight(c, start) for c in self.children[context, start])) - math.log(2)

    def probability(self, context, start, bit, n=0):
        counts = self.counts[context[:n], start]
        own = (counts[bit] + 0.5) / (sum(counts) + 1)
        if n == self.depth or not sum(self.counts[context[: n + 1], start]):
            return own
        share = math.exp(self.alone((context[:n], start)) - math.log(2) - self.weight(context[:n], start))
        return share * own + (1 - share) * self.probability(context, start, bit, n + 1)

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


@pytest.mark.parametrize("small", [False, True])
def test_equals_the_plain_tree(spark, monkeypatch, small):
    if small:  # many chunks, blocks and subtrees
        for name, value in {"CHUNK_BYTES": 50, "BLOCK_BYTES": 7, "PARTS": 3}.items():
            monkeypatch.setattr(context_tree, name, value)
    texts = ["the cat  sat\non the mat", "The Cat", "", None, "été \x00 x", "the the the the", "a" * 40]
    unseen = ["the cat was", "zebra", None, "", "the hat sat"]
    rows = [(i, t, False, "", 0) for i, t in enumerate(texts)] + [(i + 100, t, True, "", 0) for i, t in enumerate(unseen)]
    result = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(rows, DOCS)).collect()}
    tree = PlainTree(texts, context_tree.DEPTH)
    counts = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for key, text, held_out, *_ in rows:
        tokens = [*(text or "").encode().lower().split(), None]
        own = result[key]
        assert own.score == pytest.approx(tree.score(text))
        assert own.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens))
        assert (own.n_tokens, own.n_known, own.train_tokens, own.held_out) == (len(tokens), sum(counts[w] > 0 for w in tokens), n, held_out)


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7, 1e3, 1e9])
    assert context_tree.log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-9)


def test_tables_without_training_texts_or_rows(spark):
    rows = spark.createDataFrame([(1, "ab", True, "", 0), (1, "ab", None, "", 0)], DOCS)
    assert [r.score for r in context_tree.score_texts(rows).collect()] == [pytest.approx(24 * math.log10(0.5))] * 2
    assert context_tree.score_texts(rows.limit(0)).count() == 0


def test_unseen_prose_is_likelier_than_under_word_counts(spark, data_root):
    result = text_probabilities(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score").alias("tree"), F.sum("base_score").alias("words")).first()
    assert result.tree > result.words
