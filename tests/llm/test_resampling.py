"""Drawing documents by their likeness to a target, and the radix sort behind it."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from reportflow.llm import resampling

DOCS = "doc_id long, text string, key string, slot int"


def plain(docs, target, percent=25, min_words=20):
    """The same draw in plain Python: {doc_id: (n_features, weight, score, rank)}."""

    def features(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, wanted = [0] * 10000, [0] * 10000
    for texts, counts in ((docs.values(), corpus), (target, wanted)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (sum(corpus) + 10000) / ((corpus[b] + 1) * (sum(wanted) + 10000))))
    rows, long_enough = {}, []
    for key, text in docs.items():
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = (len(found), weight, score)
        if len(words) >= min_words:
            long_enough.append((-score, key))
    drawn = sorted(long_enough)[: len(long_enough) * percent // 100]
    ranks = {key: i + 1 for i, (_, key) in enumerate(drawn)}
    return {key: (*row, ranks.get(key)) for key, row in rows.items()}


def test_equals_the_plain_draw(spark, monkeypatch):
    monkeypatch.setattr(resampling, "TEXT_BLOCK", 64)  # so that texts are read in many blocks
    draw = random.Random(5)
    words = ["Haus", "tree", "été", "x9", "Ñandú", "a-b", "\x00", "İstanbul", "word's"]
    docs = {i * 37 - 900: " ".join(draw.choices(words, k=draw.choice([0, 1, 19, 20, 60]))) for i in range(150)}
    docs |= {5_000_000_000: None, 7: "", 8: "tree " * 5000, 9: "ü" * 3000}
    target = ["tree Haus tree", None, "", "x9 tree"]
    rows = spark.createDataFrame([(k, t, "own", 1) for k, t in docs.items()], DOCS)
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    result = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert result == plain(docs, target)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten " * 3
    rows = spark.createDataFrame([(1, text, "", 0)] * 6 + [(None, text, "", 0), (None, None, "", 0)], DOCS)
    found = resampling.resample(rows, rows.limit(0), percent=100).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 8))
    assert resampling.resample(rows.limit(0), rows).count() == 0


@pytest.mark.parametrize("block_bits", [2, 20])
def test_radix_sort_is_stable_and_orders_signed_numbers(spark, monkeypatch, block_bits):
    monkeypatch.setattr(resampling, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(resampling, "DIGIT_BITS", 3)
    draw = random.Random(1)
    keys = [(draw.choice([-5, 0, 3, 700]), draw.randrange(-40, 40)) for _ in range(200)]
    rows = spark.createDataFrame([(a, b) for a, b in keys], "a long, b long").repartition(5)
    result = resampling.radix_sorted(rows, [F.col("a"), F.col("b")]).orderBy("slot").collect()
    assert [r.slot for r in result] == list(range(200))
    assert [(r.a, r.b) for r in result] == sorted(keys)
