"""Token files, WARC files, the source mix and the pipeline, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from reportflow.llm import huffman, source_mix, token_files, warc_files
from reportflow.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_huffman_codes_are_short_and_complete():
    rng = np.random.default_rng(1)
    for n, limit in ((1, 8), (2, 8), (7, 3), (300, 9), (5000, 18)):
        counts = rng.integers(0, 1000, n) ** 2 + (np.arange(n) == 0)
        lengths = huffman.code_lengths(counts, limit)
        used = counts > 0
        assert lengths.max() <= limit and (lengths[used] > 0).all() and not lengths[~used].any()
        if used.sum() > 1:
            assert np.isclose((2.0 ** -lengths[used].astype(float)).sum(), 1)


def test_token_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    rows = [(5, None), (6, ""), (None, " lead  two \n\n x  y   z\t"), (7, "a<|endoftext|>b c"), (7, "  "), (3, " "), (2, "it's  a 'test'   1 2  3 日本 語 　x  y"), (1, "x " * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("extra"))
    manifest = token_files.write_token_files(docs, TOKENIZER, work_dir(spark, "tokens"), file_bytes=1000)
    found = token_files.read_digests(spark, manifest).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 5, 6, 7, 7]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    empty = token_files.write_token_files(docs.limit(0), TOKENIZER, work_dir(spark, "tokens"))
    assert token_files.read_digests(spark, empty).count() == 0


def test_coding_long_texts_takes_little_memory():
    ids, sizes = np.arange(4_000_000) % 1000, np.full(1000, 4000)
    batch = pa.record_batch([pa.array(range(1000)), token_files._binary(ids.astype("<u2"), sizes)], names=["key", "ids"])
    lengths = huffman.code_lengths(np.ones(1000, np.int64))
    tracemalloc.start()
    try:
        n = sum(sum(part.column("n_tokens").to_pylist()) for part in token_files._coded("<u2", lengths)(iter([batch])))
        assert n == len(ids)
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_words_built_to_collide_get_their_own_ids(spark):
    """A word of 1,024 letters and its mirror agree in any polynomial hash modulo a power of two."""
    from tokenizers import Tokenizer

    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = token_files.read_digests(spark, token_files.write_token_files(docs, TOKENIZER, work_dir(spark, "tokens"))).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]


def test_pages_that_share_a_key_keep_their_own_payloads(spark):
    pages = [(1, "http://a.org/", "same"), (2, "http://b.org/", "same"), (2, "http://c.org/", "only here"), (2, "http://d.org/", "same"), (3, None, "only here"), (1, "http://e.org/", "same")]
    manifest = warc_files.write_warc_files(spark.createDataFrame(pages, "page_id long, url string, html string"), work_dir(spark, "warc"))
    found = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc_files.read_warc_files(spark, manifest).collect())
    assert found == {(1, "response", None, 4): 2, (2, "revisit", 1, 4): 2, (2, "response", None, 9): 1, (3, "revisit", 2, 9): 1}
    records = [r for m in manifest.collect() for r in warc_files.read_records(m.uri)]
    assert Counter(block.partition(b"\r\n\r\n")[2] for h, block in records if h["WARC-Type"] == "response") == {b"same": 2, b"only here": 1}
    stored = {h["WARC-Record-ID"]: h["WARC-Target-URI"] for h, _ in records if h["WARC-Type"] == "response"}
    assert all(stored[h["WARC-Refers-To"]] == h["WARC-Refers-To-Target-URI"] for h, _ in records if h["WARC-Type"] == "revisit")


def test_columns_named_like_internal_ones_stay(spark):
    from reportflow.llm import ngram_join, pseudonyms, template_leaks

    text = "Made up for the test: write to ann@example.org before the second of May please"
    docs = spark.createDataFrame([(1, text, 1, 2, 3, 4)], "doc_id long, text string, _row int, _leak int, _found int, _new int")
    questions = spark.createDataFrame([(1, "What is the boiling point of water at sea level in degrees?")], "item_id long, text string")
    assert ngram_join.one_of_each_group(docs).collect() == docs.collect()
    assert template_leaks.without_leaks(docs, questions).collect() == docs.collect()
    changed = pseudonyms.pseudonymise(docs, "secret").first()
    assert changed.n_replaced == 1 and changed["_found"] == 3 and changed["_new"] == 4


def test_warc_files_give_back_every_page(spark):
    pages = {3: "<p>a</p>", 1: "<p>a</p>", 2: "", 5: None, 4: "é\r\n\r\nWARC/1.1\r\n", 9: "<p>a</p>", 7: "x" * 300_000}
    frame = spark.createDataFrame([(k, None if k == 4 else f"http://a.org/{k}\r\nx", v) for k, v in pages.items()], "page_id long, url string, html string")
    frame = frame.unionByName(spark.createDataFrame([(None, "u", "<p>a</p>")], frame.schema))
    hashes = []
    for _ in range(2):
        manifest = warc_files.write_warc_files(frame, work_dir(spark, "warc"), file_bytes=400)
        hashes.append([r.sha1 for r in manifest.orderBy("shard", "number").collect()])
        found = {r.page_id: r for r in warc_files.read_warc_files(spark, manifest).collect()}
        assert set(found) == {*pages, None}
    assert hashes[0] == hashes[1]
    first = {"<p>a</p>": 1, "": 2}
    for key, html in pages.items():
        payload = (html or "").encode()
        refers_to = first.get(html or "")
        refers_to = None if refers_to == key else refers_to
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(found[key])[1:] == (len(payload), digest, "revisit" if refers_to else "response", refers_to)
    assert found[None].record_type == "response"
    empty = warc_files.write_warc_files(frame.limit(0), work_dir(spark, "warc"))
    assert warc_files.read_warc_files(spark, empty).count() == 0


def test_warc_shards_stay_even_with_outlying_and_null_keys(spark):
    keys = [*range(800), 1 << 60, -(1 << 62), *[None] * 800]
    pages = spark.createDataFrame([(k, f"http://a.org/{at}", f"page {at}") for at, k in enumerate(keys)], "page_id long, url string, html string")
    manifest = warc_files.write_warc_files(pages, work_dir(spark, "warc"))
    per_shard = Counter()
    for r in manifest.collect():
        per_shard[r.shard] += r.n_records
    assert sum(per_shard.values()) == len(keys) and len(per_shard) == 8
    assert max(per_shard.values()) < 2 * len(keys) / 8
    found = Counter(r.page_id for r in warc_files.read_warc_files(spark, manifest).collect())
    assert found == Counter(keys)


def _targets(sizes: dict, weights: tuple, total: float) -> dict:
    """Share by weight, cap, and share the rest again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped: dict = {}
    while True:
        left = total - sum(capped.values())
        open_ = [s for s in names if s not in capped]
        target = capped | {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if target[s] > 2 * sizes[s] + 1e-9]
        if not above:
            return target
        capped |= {s: 2 * sizes[s] for s in above}


def test_the_mix_meets_its_targets(spark, words):
    rows = [(k, "w " * (1 + k * 37 % 90), "en", [None, "a", "b", "B", "é", "zz"][k * k % 17 % 6], 1) for k in range(3000)]
    rows += [(5000, None, "en", "a", 0), (None, "one two", "en", "only null", 1), (5001, "", None, "nothing", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("extra"))
    copies, plan = source_mix.mix_copies(docs)
    found = copies.collect()
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix_copies(docs)[0].collect()))
    source = {k: s for k, _, _, s, _ in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for k, text, _, s, _ in rows:
        sizes[s] += len(words(text))
    for r in found:
        taken[source[r.doc_id]] += r.copies * r.size
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 2 and r.source_size == sizes[source[r.doc_id]]
    want = _targets(sizes, (5, 2, 1), 1.5 * sum(sizes.values()))
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - target[s]) <= 90
    mixed = source_mix.expand(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in found if r.copies})
    assert source_mix.mix_copies(docs.limit(0))[0].count() == 0


def test_pipeline_runs_over_whole_tables(spark, small):
    written = corpus_pipeline.run(spark, small)
    rows = written.orderBy("start").collect()
    assert len(rows) > 50 and rows[0].start == 0
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:], strict=False))
