"""Accounts, lenders, subjects and store keys, against plain-Python versions over the small tables."""

import json
import re
from collections import defaultdict

import plain_model as pm
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from records import parsed

from reportflow import jobs, portfolio
from reportflow.operators.accounts import LEVELS, report_accounts, spans_between
from reportflow.operators.legacy import LEGACY_TEXT, migrate_legacy_cells, version_issue

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _key(p):
    return pm.row_key(pm.composite(p["id_card"], p["type"], p["business_number"]))


def _reports(data_dir):
    """Valid report messages in write order: (ts, part, offset), row key, parsed message."""
    found = [((ts, part, offset), _key(p), p) for (_, part, offset), (ts, p, _) in parsed(data_dir, "credit_report_in").items() if p["reject_reason"] is None]
    return sorted(found, key=lambda m: m[0])


def _accounts(report):
    """(pos, acct_no, org, balance, overdue_months, status) of a report as the plain model reads it."""
    elements = report.get("accounts") if isinstance(report, dict) else None
    text = lambda v: v if type(v) is str else None
    number = lambda v: float(v) if isinstance(v, pm.Num) else None
    for pos, a in enumerate(elements if isinstance(elements, list) else [], 1):
        if isinstance(a, dict):
            overdue = number(a.get("overdue_months"))
            whole = overdue is not None and overdue.is_integer() and abs(overdue) < 2**31
            yield pos, text(a.get("acct_no")), text(a.get("org")), number(a.get("balance")), int(overdue) if whole else None, text(a.get("status"))


@FOLDERS
def test_current_accounts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stored = jobs.upsert_reports(spark, data_dir).where("family = 'cf' and qualifier = 'report'").collect()
    want = {(r.row_key, *a) for r in stored for a in _accounts(pm.read_object(r.report))}
    rows = portfolio.current_accounts(spark, data_dir).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0


def test_accounts_of_odd_reports(spark):
    reports = {
        # Made up for the test: members of other types than expected, and texts that are no single object.
        "types": '{"accounts":[1,{"acct_no":7,"org":" a ","balance":"5","overdue_months":2.5},null,{"balance":1e3,"overdue_months":2.0,"status":""}]}',
        "large": '{"accounts":[{"overdue_months":3000000000,"org":"x","org":"y","Balance":1}]}',
        "object": '{"accounts":{"org":"x"}}',
        "missing": "{}",
        "null": "null",
        "array": '[{"accounts":[{}]}]',
        "followed": '{"accounts":[{}]} x',
        "two": '{"accounts":[{}]},{}',
        "legacy": "score=1",
        "empty": "",
        "none": None,
    }
    jobs.prepare_session(spark)
    rows = report_accounts(spark.createDataFrame(list(reports.items()), "row_key string, report string")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("large", 1, None, "y", None, None, None),
        ("types", 2, None, " a ", None, None, None),
        ("types", 4, None, None, 1000.0, 2, ""),
    ]


@FOLDERS
def test_lender_exposure_daily(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    reports, want = _reports(data_dir), {}
    for day in {m[0][0].date() for m in reports}:
        current = {key: p["ex_data"] for at, key, p in reports if at[0].date() <= day}
        sums = defaultdict(lambda: [0, 0.0, 0])
        for report in current.values():
            for _, _, org, balance, overdue, _ in _accounts(report):
                total = sums[org]
                total[0] += 1
                total[1] += balance or 0.0
                total[2] += (overdue or 0) > 0
        want |= {(day, org): total for org, total in sums.items()}
    rows = portfolio.lender_exposure_daily(spark, data_dir).collect()
    assert {(r.day, r.org) for r in rows} == set(want) and len(rows) == len(want) > 0
    assert all([r.n_accounts, pytest.approx(r.total_balance), r.n_overdue] == want[r.day, r.org] for r in rows)


def test_spans_cover_each_day_once(spark):
    ranges = [(a, b) for a in range(1, 20) for b in range(a, 40)] + [(5, 1 << LEVELS)]
    rows = spark.createDataFrame(ranges, "a bigint, b bigint").select("a", "b", spans_between(F.col("a"), F.col("b")).alias("spans")).collect()
    for a, b, spans in rows:
        edges = sorted((s.span << s.level, (s.span + 1) << s.level) for s in spans)
        assert all(end == start for (_, end), (start, _) in zip(edges, edges[1:]))
        assert (edges[0][0], edges[-1][1]) == (a, b) if a < b else not edges
        assert len(edges) <= 2 * LEVELS


@FOLDERS
def test_subject_credit_profile(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    by_subject, queries = defaultdict(list), defaultdict(list)
    for r in jobs.current_report_summary(spark, data_dir).collect():
        by_subject[r.id_card].append(r)
    for ts, p, _ in parsed(data_dir, "credit_query_in").values():
        if p["reject_reason"] is None:
            queries[p["id_card"]].append(ts)
    subjects = ({p["id_card"] for _, _, p in _reports(data_dir)} | set(queries)) - {None}
    rows = portfolio.subject_credit_profile(spark, data_dir).collect()
    assert {r.id_card for r in rows} == subjects and len(rows) == len(subjects) > 0
    worst = lambda pick, values: pick((v for v in values if v is not None), default=None)
    for r in rows:
        own, asked = by_subject[r.id_card], queries[r.id_card]
        assert (r.n_reports, r.n_accounts, r.n_queries) == (len(own), sum(o.n_accounts for o in own), len(asked))
        assert r.total_balance == pytest.approx(sum(o.total_balance for o in own))
        assert (r.max_overdue_months, r.min_score) == (worst(max, (o.max_overdue_months for o in own)), worst(min, (o.score for o in own)))
        assert (r.last_query_ts and r.last_query_ts.replace(tzinfo=None)) == max(asked, default=None)


@FOLDERS
def test_split_report_keys(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    current = {key: (at, p["id_card"], p["type"], p["business_number"]) for at, key, p in _reports(data_dir)}
    lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s.strip(" \t\r\n"))
    businesses = defaultdict(list)
    for key, (at, *fields) in current.items():
        if None not in fields:
            businesses[tuple(map(lower, fields))].append((at, key))
    want = {(key, *current[key][1:], len(keys), max(keys)[1]) for keys in businesses.values() if len(keys) > 1 for _, key in keys}
    rows = portfolio.split_report_keys(spark, data_dir).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def _migrated(value):
    """The JSON value that a stored text stands for; None if it is no report."""
    if re.fullmatch(r"([A-Za-z0-9_]+=[^;]*)(;[A-Za-z0-9_]+=[^;]*)*;?", value):
        pairs = [p.split("=", 1) for p in (value[:-1] if value.endswith(";") else value).split(";")]
        return {n: int(v) if re.fullmatch("[0-9]+", v) else v for n, v in pairs}
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


@FOLDERS
def test_migrate_legacy_cells(spark, data_root, folder, tmp_path):
    data_dir, want = f"{data_root}/{folder}", {}
    versions = pq.read_table(f"{data_dir}/report_store.parquet").to_pylist()
    usable = [v for v in versions if re.fullmatch("[0-9a-fA-F]{16}", v["row_key"]) and _migrated(v["value"]) is not None]
    for v in sorted(usable, key=lambda v: (-v["ts"].timestamp(), v["family"], v["qualifier"], v["row_key"])):
        want.setdefault(v["row_key"].lower(), (_migrated(v["value"]), v["ts"].replace(tzinfo=None)))
    migrated = portfolio.migrate_legacy_cells(spark, data_dir, str(tmp_path))
    rows = migrated.collect()
    assert {r.row_key: (json.loads(r.report), r.ts.replace(tzinfo=None)) for r in rows} == want and len(rows) == len(want)
    assert {(r.family, r.qualifier) for r in rows} == {("cf", "report")}
    unusable = spark.read.parquet(f"{tmp_path}/unusable")
    assert unusable.count() == len(versions) - len(usable) and unusable.where("issue is null").isEmpty()
    again = migrate_legacy_cells(migrated.withColumnRenamed("report", "value"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_legacy_text(spark):
    # Made up for the test: old cell texts, good and bad.
    good = ["a=1", "a=1;", "a=007;b=x=y;a= 5", 'q="\\;n=\n', "a=", "a=1;A=2;a=3"]
    bad = ["", "=1", "a", "a=1;;", "a b=1", "{'a':1}", "[1]", "null", '{"a":1} x', "a=1;b", None]
    jobs.prepare_session(spark)
    rows = [(f"{i:016x}", v) for i, v in enumerate(good + bad)]
    cells = spark.createDataFrame(rows, "row_key string, value string").selectExpr("*", "'f' family", "'q' qualifier", "timestamp'2026-01-01' ts")
    checked = cells.withColumn("issue", version_issue(F.col("row_key"), F.col("value")))
    assert {r.value for r in checked.where("issue is null").collect()} == set(good)
    got = {r.row_key: json.loads(r.report) for r in migrate_legacy_cells(checked.where("issue is null")).collect()}
    assert got == {f"{i:016x}": _migrated(v) for i, v in enumerate(good)} and LEGACY_TEXT


def test_topic_start_positions(spark, odd):
    stored = {(r.group_id, r.topic, r.part_id): r.next_offset for r in jobs.load_offsets(spark, odd).collect()}
    nodes = pq.read_table(f"{odd}/offset_nodes.parquet").column("zk_path").to_pylist()
    groups = {m.group(1) for m in (re.search(r"/consumers/([^/]+)/offsets/", p) for p in nodes) if m}
    marks = pq.read_table(f"{odd}/partition_marks.parquet").to_pylist()
    want = {}
    for group in groups:
        for topic in {m["topic"] for m in marks}:
            parts = sorted({m["partition"] for m in marks if m["topic"] == topic})
            offsets = [stored.get((group, topic, p)) for p in parts]
            known = any(k[:2] == (group, topic) for k in stored)
            starts = {topic: {str(p): -2 if o is None else o for p, o in zip(parts, offsets)}}
            want[group, topic] = json.dumps(starts, separators=(",", ":")) if known else "latest"
    rows = portfolio.topic_start_positions(spark, odd).collect()
    assert {(r.group_id, r.topic): r.positions for r in rows} == want and len(rows) == len(want) > 0


@FOLDERS
def test_deliver_announced_reports(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    reports, events = _reports(data_dir), defaultdict(int)
    for _, key, p in reports:
        events[p["tenant_id"], key] += 1
    writer = {key: p["tenant_id"] for _, key, p in reports}
    stored = {r.row_key: r.report for r in jobs.current_reports(spark, data_dir).collect()}
    rows = portfolio.deliver_announced_reports(spark, data_dir).collect()
    assert {(r.tenant_id, r.row_key): (r.report, r.n_events, r.other_tenant) for r in rows} == {
        (tenant, key): (stored[key], n, writer[key] != tenant) for (tenant, key), n in events.items()
    }
    assert len(rows) == len(events) > 0
