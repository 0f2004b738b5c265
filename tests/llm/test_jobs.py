"""The corpus jobs over whole tables, against plain Python."""

from __future__ import annotations

import zlib

from reportflow.llm import jobs

RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}


def _judged(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    rest = rest.split("#")[0].split("?")[0] if found else ""
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = [h + p for h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, next((v for (h, p), v in RULES.items() if h + p == rule), "allow")


def test_url_verdicts_equal_plain_python(spark, data_root, odd):
    for folder in (f"{data_root}/sf0.01", odd):
        pages = jobs.table(spark, folder, "pages").select("page_id", "url").collect()
        found = jobs.url_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict").collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(repr((r.page_id, *_judged(r.url))) for r in pages)


def test_quality_scores_hold_a_fifth_out_and_rank_unseen_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = {r.doc_id: r for r in jobs.quality_scores(spark, folder).collect()}
    assert len(scores) == jobs.table(spark, folder, "documents").count()
    for key, row in scores.items():
        assert row.held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").collect() if r.doc_id in scores and scores[r.doc_id].held_out}
    good, bad = ([scores[k].score for k, label in labels.items() if label == wanted] for wanted in (1, 0))
    in_order = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert in_order > 0.7 * len(good) * len(bad)


def test_languages_of_unseen_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r.lang for r in jobs.table(spark, folder, "documents").select("doc_id", "lang").collect()}
    found = jobs.document_languages(spark, folder).collect()
    assert {r.doc_id for r in found} == set(known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    unseen = [r.lang_pred == known[r.doc_id] for r in found if r.held_out and known[r.doc_id] is not None]
    assert sum(unseen) > 0.9 * len(unseen)
