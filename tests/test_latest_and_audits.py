import json
from collections import defaultdict

from pyspark.sql import functions as F

from plain_model import composite, row_key, to_json
from records import distinct_messages, parsed as plain_parsed
from reportflow import jobs
from reportflow.operators import audits


POSITION_COLS = ["topic", "part_id", "msg_offset"]


def _current_brute(data_dir):
    best = {}
    for (topic, part, off), (ts, p, _) in plain_parsed(data_dir, "credit_report_in").items():
        if p["reject_reason"] is not None:
            continue
        rk = row_key(composite(p["id_card"], p["type"], p["business_number"]))
        order = (ts, part, off)
        if rk not in best or order > best[rk][0]:
            best[rk] = (order, to_json(p["ex_data"]), (p["id_card"], p["type"], p["business_number"]))
    return best


def test_current_reports_match_brute_force(spark, odd):
    exp = _current_brute(odd)
    got = {r.row_key: r for r in jobs.current_reports(spark, odd).collect()}
    assert set(got) == set(exp)
    for rk, (order, report, key) in exp.items():
        r = got[rk]
        assert (r.part_id, r.msg_offset) == order[1:]
        assert (r.id_card, r.type, r.business_number) == key
        assert json.loads(r.report, parse_float=float) == json.loads(report, parse_float=float)


def test_current_reports_ignore_order_and_copies(spark, odd):
    from reportflow.operators.cells import report_cells
    from reportflow.operators.envelope import parse_messages, valid_messages
    from reportflow.operators.latest import current_reports
    from reportflow.session import prepare_session
    from reportflow.sources.records import decode_messages, read_records

    prepare_session(spark)
    records = read_records(spark, f"{odd}/credit_records.parquet").where(F.col("topic") == "credit_report_in")
    # Every record three times, shuffled: the result must not move.
    noisy = records.unionByName(records).unionByName(records).orderBy(F.rand(3)).distinct()
    cells = report_cells(valid_messages(parse_messages(decode_messages(noisy))), keep=["id_card", "type", "business_number"])
    a = current_reports(cells)
    b = jobs.current_reports(spark, odd).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # The copies left in: the latest pick must not change either.
    tripled = records.unionByName(records).unionByName(records).orderBy(F.rand(5))
    kept = report_cells(valid_messages(parse_messages(decode_messages(tripled))), keep=["id_card", "type", "business_number"])
    c = current_reports(kept)
    assert c.count() == a.count() and a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_offset_gaps_and_lateness_brute_force(spark, odd):
    by_part = defaultdict(dict)
    for (topic, part, off), (ts, _, _) in distinct_messages(odd).items():
        by_part[(topic, part)][off] = ts
    gaps, late = set(), {}
    for key, offs in by_part.items():
        seq = sorted(offs)
        for a, b in zip(seq, seq[1:]):
            if b - a > 1:
                gaps.add((*key, a + 1, b, b - a - 1))
        running = None
        for o in seq:
            if running is not None and offs[o] < running:
                late[(*key, o)] = running
            running = offs[o] if running is None else max(running, offs[o])
    # Small buckets force the two-level path across bucket borders.
    pos = audits.positions(jobs.read_records(spark, f"{odd}/credit_records.parquet"))
    got_gaps = {tuple(r) for r in audits.offset_gaps(pos, bucket=7).collect()}
    assert got_gaps == gaps
    recs = jobs.read_records(spark, f"{odd}/credit_records.parquet").withColumnRenamed("timestamp", "ts")
    got_late = {(r.topic, r.part_id, r.msg_offset): r.prior_max_ts for r in audits.out_of_order_messages(audits.positions(recs, ["ts"]), bucket=5).collect()}
    assert set(got_late) == set(late)
    assert all(got_late[k] == late[k] for k in late)


def test_load_offsets_and_resume(spark, odd):
    offsets = {(r.group_id, r.topic, r.part_id): r for r in jobs.load_offsets(spark, odd).collect()}
    for r in offsets.values():
        assert r.valid == (r.next_offset is not None)
        assert r.next_offset is None or r.next_offset >= 0
    stored = {k[2]: v.next_offset for k, v in offsets.items() if k[:2] == ("credit_ingest", "credit_report_in")}
    resumed = jobs.resume_from_stored_offsets(spark, odd).collect()
    assert all(stored.get(r.part_id) is None or r.msg_offset >= stored[r.part_id] for r in resumed)
    expected = [p for p in distinct_messages(odd, "credit_report_in") if stored.get(p[1]) is None or p[2] >= stored[p[1]]]
    assert len(resumed) == len(expected)


def test_reject_sample_is_seeded_and_bounded(spark, odd):
    a = jobs.reject_audit_sample(spark, odd, per_reason=5, seed=11)
    b = jobs.reject_audit_sample(spark, odd, per_reason=5, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {r.reject_reason: r["count"] for r in a.groupBy("reject_reason").count().collect()}
    totals = {r.reject_reason: r["count"] for r in jobs.rejected_messages(spark, odd).groupBy("reject_reason").count().collect()}
    assert counts == {k: min(5, v) for k, v in totals.items()}


def test_sample_paths_match_full_ranking(spark, odd):
    from reportflow.operators.sample import _uniform, sample_per_group

    rejects = jobs.rejected_messages(spark, odd)
    drawn = rejects.select("reject_reason", *POSITION_COLS, _uniform(3).alias("_u")).collect()
    want = set()
    for reason in {r.reject_reason for r in drawn}:
        rows = sorted((r._u, r.topic, r.part_id, r.msg_offset) for r in drawn if r.reject_reason == reason)
        want |= {(reason, *row[1:]) for row in rows[:4]}
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    old = spark.conf.get(key)
    try:
        for threshold in ("1000", "2"):
            spark.conf.set(key, threshold)
            got = {(r.reject_reason, r.topic, r.part_id, r.msg_offset) for r in sample_per_group(rejects, "reject_reason", 4, 3).collect()}
            assert got == want
    finally:
        spark.conf.set(key, old)


def test_clusters_brute_force(spark, small):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = set()
    for _, (_, p, _) in plain_parsed(small, "credit_report_in").items():
        if p["reject_reason"] is None and p["id_card"] is not None and p["business_number"] is not None:
            ids.add(p["id_card"])
            a, b = find(("i", p["id_card"])), find(("b", p["business_number"]))
            if a != b:
                parent[a] = b
    comp = defaultdict(set)
    bns = defaultdict(set)
    for i in ids:
        comp[find(("i", i))].add(i)
    for node in list(parent):
        if node[0] == "b":
            bns[find(node)].add(node[1])
    got = {r.id_card: r for r in jobs.linked_business_clusters(spark, small).collect()}
    assert set(got) == ids
    for root, members in comp.items():
        for i in members:
            assert got[i].cluster_id == min(members) and got[i].cluster_size == len(members)
            assert got[i].n_business_numbers == len(bns[root])


def test_clusters_of_long_chains(spark):
    import random

    from reportflow.operators.graph import linked_business_clusters

    # Made-up subjects and business numbers: two chains far longer than any number of label
    # propagation rounds, a star, repeated links and links with a missing end.
    rng = random.Random(5)
    rows = []
    for chain, length in (("a", 700), ("c", 350)):
        names = [f"{chain}{rng.randrange(10**9):09d}" for _ in range(length)]
        for k in range(length - 1):
            rows.append((names[k], f"bn-{chain}-{k}"))
            rows.append((names[k + 1], f"bn-{chain}-{k}"))
    rows += [(f"s{k:03d}", "hub") for k in range(50)] + [("s001", "hub"), (None, "hub"), ("lone", None), ("", "empty-id")]
    rng.shuffle(rows)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, b in rows:
        if i is not None and b is not None:
            parent[find(("i", i))] = find(("b", b))
    members, bns = defaultdict(set), defaultdict(set)
    for node in list(parent):
        (members if node[0] == "i" else bns)[find(node)].add(node[1])
    want = {i: (min(m), len(m), len(bns[root])) for root, m in members.items() for i in m}
    valid = spark.createDataFrame(rows, "id_card string, business_number string")
    got = {r.id_card: (r.cluster_id, r.cluster_size, r.n_business_numbers) for r in linked_business_clusters(valid).collect()}
    assert got == want
