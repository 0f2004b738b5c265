"""The n-gram join, host rules and URL rules against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from reportflow.llm import host_rules, ngram_join, url_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list[str | None]:
    """Texts with exact copies, near copies in chains, shared passages and odd cases."""
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared, texts = fresh(40), [None, "", " \n ", "One", "one", "two words", "a b c", "A B C", "a a a a a a a a"]
    for _ in range(6):
        base = fresh(120)
        texts += [" ".join(base)] * 3
        for edits in range(1, 9):
            near = list(base)
            for at in rng.sample(range(len(near)), edits):
                near[at] = fresh(1)[0]
            texts.append(" ".join(near))
    texts += [" ".join(fresh(30) + shared + fresh(30)) for _ in range(25)]
    rng.shuffle(texts)
    return texts


def _groups(texts: dict[int, str | None], words, size: int, percent: int) -> tuple[dict, dict]:
    sets = {}
    for key, text in texts.items():
        found = words((text or "").translate(LOWER))
        sets[key] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and least[b] < least[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return sets, least


def test_groups_equal_those_of_all_pairs(spark, words):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in texts.items()], SCHEMA)
    for size, percent in ((4, 85), (5, 80)):
        sets, least = _groups(texts, words, size, percent)
        found = {r.doc_id: r for r in ngram_join.similar_documents(docs, size=size, percent=percent).collect()}
        assert {k: r.n_grams for k, r in found.items()} == {k: len(s) for k, s in sets.items()}
        assert {k: r.group_key for k, r in found.items()} == least


def test_overlaps_of_documents_made_of_shared_passages(spark, words):
    """Documents that all share passages, and long ones that share more words than one column can weigh."""
    rng = random.Random(3)
    passages = [" ".join(f"p{k}w{j}" for j in range(12)) for k in range(9)]
    texts = {k: " ".join(sorted(rng.sample(passages, rng.randrange(4, 9)))) + f" own{k}" for k in range(70)}
    long = [f"x{k}" for k in range(40_000)]
    texts |= {100: " ".join([*long, "a"]), 101: " ".join([*long, "b"]), 102: " ".join(long[:33_000]), 103: " ".join(["c", *long[:33_500]])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for percent in (60, 85):
        _, least = _groups(texts, words, 4, percent)
        found = ngram_join.similar_documents(docs, percent=percent).collect()
        assert {r.doc_id: r.group_key for r in found} == least


def test_most_documents_without_partners_are_left_out_early(spark, monkeypatch):
    rng = random.Random(8)
    line = [f"common{k}" for k in range(12)]
    texts = {k: [f"w{rng.randrange(10**6)}" for _ in range(300)] + line for k in range(200)}
    texts[200] = [*texts[7][:150], "other", *texts[7][151:]]
    tables, write = {}, ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, name, *more: tables.setdefault(name, write(df, name, *more)))
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in texts.items()], "doc_id long, text string")
    found = ngram_join.similar_documents(docs).collect()
    assert {r.doc_id: r.group_key for r in found} == {k: 7 if k == 200 else k for k in texts}
    assert 2 <= tables["ngram-likely"].count() <= 20


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, "en", "a", 5), (2, text, "en", "b", 5), (None, text, None, None, None), (3, None, None, "a", 0), (4, "other words here", "en", "a", 1)]
    docs = spark.createDataFrame([*rows, rows[4]], SCHEMA).withColumn("row", F.lit("extra"))
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == {text: 1, None: 1, "other words here": 1}
    assert ngram_join.one_of_each_group(docs.limit(0)).count() == 0


def _measures(text: str | None, words) -> tuple:
    found, text = words(text), text or ""
    windows = Counter(tuple(found[k : k + 3]) for k in range(len(found) - 2))
    repeated = {k + j for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for j in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if words(line):
            lines += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated)


def test_document_measures_equal_plain_python(spark, words):
    texts = [None, "", "\n\n", "a\na\n a\na", "é日本 | x", "a b c a b c d", "x x x x", "one\n\ntwo\none\n", "#" * 5, "a b\na b", "ends\n"]
    texts += [" ".join(random.Random(k).choices("abcde", k=k)) + "\n" * (k % 3) for k in range(1, 90, 4)]
    docs = spark.createDataFrame([(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", 1) for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        own = _measures(text, words)
        assert tuple(found[k][m] for m in host_rules.MEASURES) == own, text
        assert found[k].base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0])
        assert not (found[k].base_failed and found[k].kept)


def test_a_failing_host_takes_its_good_documents_along(spark):
    good = " ".join(f"w{k}" for k in range(80))
    rows = [(f"good{h}", False) for h in range(20) for _ in range(50)] + [("bad", k > 0) for k in range(50)] + [("small", True)]
    docs = spark.createDataFrame([(k, "short" if bad else good, "en", host, 1) for k, (host, bad) in enumerate(rows)], SCHEMA)
    judged = host_rules.judge_documents(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {r.source for r in judged if r.host_failed} == {"bad"}
    assert all(r.kept for r in judged if r.source.startswith("good"))


RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("block", "com", "/*/private"),
]


def test_url_rules(spark):
    cases = {
        "https://Example.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://www.example.org/en/2": ("www.example.org", "/en/2", "org/", "allow"),
        "https://www.example.org/en/12#x": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://a.net/x.example.org/es/": ("a.net", "/x.example.org/es/", None, "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://a.com/b/c/private/d": ("a.com", "/b/c/private/d", "com/*/private", "block"),
        "no scheme.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://org/" + "a" * 70_000: ("org", "/" + "a" * 70_000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, host string")
    judged = url_rules.judge_urls(pages, RULES)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, [], default="block").collect()} == {"block"}
