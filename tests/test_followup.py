"""Jobs that follow up on messages, against plain-Python versions over the small tables."""

import random
from collections import Counter, defaultdict

import plain_model as pm
import pytest
from pyspark.sql import functions as F
from records import distinct_messages, parsed

from reportflow import jobs
from reportflow.operators.asof import asof_join, with_previous


@pytest.mark.parametrize("pieces", [1, 7])
def test_asof_join_with_ties_nulls_and_a_hot_key(spark, pieces):
    draw = random.Random(8)
    key = lambda: draw.choice(["hot"] * 8 + ["a", "b", None])
    right = [(key(), draw.randrange(60), draw.randrange(3)) for _ in range(400)] + [("a", None, 1)]
    left = [(i, key(), draw.randrange(-5, 70)) for i in range(200)] + [(900, "hot", None), (901, "unknown", 5)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", pieces)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = asof_join(
            spark.createDataFrame(left, "n int, k string, t int"), spark.createDataFrame(right + right, "k string, t int, tie int"), "k", ["t", "tie"]
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {n: max(((rt, tie) for rk, rt, tie in right if rk == k and None not in (k, t, rt) and rt <= t), default=None) for n, k, t in left}
    assert {r.n: r.latest and tuple(r.latest) for r in found} == want and len(found) == len(left)


def test_previous_row_across_pieces(spark):
    rows = [("hot" if i % 3 else f"k{i % 5}", i) for i in range(300)] + [(None, 1)]
    found = with_previous(spark.createDataFrame(rows, "k string, i int").repartition(6), "k", ["i"], ["i"]).collect()
    last, want = {}, {}
    for k, i in rows[:-1]:
        want[i] = last.get(k)
        last[k] = i
    assert {r.i: r.previous and r.previous.i for r in found} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_at_query(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    by_subject = defaultdict(list)
    for (_, part, offset), (ts, p, _) in parsed(data_dir, "credit_report_in").items():
        if p["reject_reason"] is None:
            by_subject[p["id_card"]].append((ts, part, offset))
    want = {}
    for pos, (ts, p, _) in parsed(data_dir, "credit_query_in").items():
        if p["reject_reason"] is None:
            before = [w for w in by_subject[p["id_card"]] if w[0] <= ts] if p["id_card"] is not None else []
            want[pos] = max(before, default=(None, None, None))
    rows = jobs.reports_at_query(spark, data_dir).collect()
    naive = lambda t: t and t.replace(tzinfo=None)
    assert {(r.topic, r.part_id, r.msg_offset): (naive(r.report_ts), r.report_part_id, r.report_offset) for r in rows} == want
    assert len(rows) == len(want)
    cells = {(r.part_id, r.msg_offset): (r.row_key, r.report) for r in jobs.report_cells(spark, data_dir).collect()}
    assert all((r.row_key, r.report) == cells.get((r.report_part_id, r.report_offset), (None, None)) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resend_requests(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    keys = distinct_messages(data_dir, "credit_report_in")
    by_subject = defaultdict(list)
    for pos, (ts, p, _) in parsed(data_dir, "credit_report_in").items():
        if keys[pos][1]:
            by_subject[keys[pos][1]].append((ts, pos[1], pos[2], p["reject_reason"]))
    want = {}
    for subject, messages in by_subject.items():
        messages.sort(key=lambda m: m[:3])
        if messages[-1][3] is not None:
            valid = [i for i, m in enumerate(messages) if m[3] is None]
            since = messages[valid[-1] + 1 :] if valid else messages
            want[subject] = (*messages[-1], messages[valid[-1]][0] if valid else None, len(since))
    naive = lambda t: t and t.replace(tzinfo=None)
    rows = jobs.resend_requests(spark, data_dir).collect()
    assert {r.msg_key: (naive(r.ts), r.part_id, r.msg_offset, r.reject_reason, naive(r.last_valid_ts), r.n_rejected) for r in rows} == want
    assert want


def test_grade_migration(spark, small):
    by_key = defaultdict(list)
    cells = {(r.topic, r.part_id, r.msg_offset): r.row_key for r in jobs.report_cells(spark, small).collect()}
    for pos, (ts, p, _) in parsed(small, "credit_report_in").items():
        if p["reject_reason"] is None:
            report = p["ex_data"] if isinstance(p["ex_data"], dict) else {}
            grade = report.get("grade")
            by_key[cells[pos]].append((ts, pos[1], pos[2], p["type"], grade if type(grade) is str else None))
    moves = Counter()
    for messages in by_key.values():
        messages.sort(key=lambda m: m[:3])
        moves.update((b[3], a[4], b[4]) for a, b in zip(messages, messages[1:]))
    rows = jobs.grade_migration(spark, small).collect()
    assert {(r.type, r.from_grade, r.to_grade): r.n_moves for r in rows} == dict(moves)
    totals = Counter()
    for (kind, old, _), n in moves.items():
        totals[kind, old] += n
    assert all(r.share == pytest.approx(r.n_moves / totals[r.type, r.from_grade]) for r in rows)


def _lost(spark, data_dir):
    sent = {(r.topic, r.part_id, r.msg_offset) for r in jobs.sent_status(spark, data_dir).collect()}
    reached = defaultdict(lambda: -1)
    for topic, part, offset in sent:
        reached[topic, part] = max(reached[topic, part], offset)
    events = {(r.topic, r.part_id, r.msg_offset) for r in jobs.status_events(spark, data_dir).collect()}
    return {e for e in events - sent if e[2] < reached[e[:2]]}


@pytest.mark.parametrize("stop", [None, "chosen", "send"])
def test_lost_status_is_sent_once(spark, small, tmp_path, stop):
    root, want = str(tmp_path), _lost(spark, small)
    assert want

    def fail(step):
        if step == stop:
            raise InterruptedError(step)

    if stop is None:
        rows = jobs.republish_lost_status(spark, small, root).collect()
        assert {(r.topic, r.part_id, r.msg_offset) for r in rows} == want and len(rows) == len(want)
    else:
        with pytest.raises(InterruptedError):
            jobs.republish_lost_status(spark, small, root, fail)
    assert jobs.republish_lost_status(spark, small, root).collect() == []
    sent = spark.read.parquet(f"{root}/status").collect()
    assert {(r.topic, r.part_id, r.msg_offset) for r in sent} == want and len(sent) == len(want)


def test_status_redeliveries(spark, small):
    runs = defaultdict(list)
    for r in jobs.sent_status(spark, small).collect():
        runs[r.topic, r.part_id, r.msg_offset].append(r)
    keys = {(r.topic, r.part_id, r.msg_offset): r.key for r in jobs.status_events(spark, small).collect()}
    want = {
        pos: (keys.get(pos), len({r.stream_id for r in rows}), len(rows), min(r.sent_at for r in rows), max(r.sent_at for r in rows))
        for pos, rows in runs.items()
        if len({r.stream_id for r in rows}) > 1
    }
    got = jobs.status_redeliveries(spark, small).collect()
    assert {(r.topic, r.part_id, r.msg_offset): (r.key, r.n_streams, r.n_events, r.first_sent_at, r.last_sent_at) for r in got} == want and want
