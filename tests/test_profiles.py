"""Brute-force checks of the profile, status and store queries on the odd table set."""

import hashlib
import json
import math
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from plain_model import Num, as_text, composite, read_object, row_key, to_json
from records import distinct_messages, parsed as plain_parsed
from reportflow import jobs

REPORT = "credit_report_in"


@pytest.fixture(scope="module")
def plain(odd):
    return plain_parsed(odd)


def _valid(plain, topic=REPORT):
    return {pos: (ts, p) for pos, (ts, p, _) in plain.items() if pos[0] == topic and p["reject_reason"] is None}


def test_reject_summary(spark, odd, plain):
    want = defaultdict(Counter)
    for (topic, _, _), (ts, p, _) in plain.items():
        c = want[(topic, ts.date())]
        c["n_messages"] += 1
        c["n_" + (p["reject_reason"] or "valid")] += 1
    for r in jobs.reject_summary(spark, odd).collect():
        c = want.pop((r.topic, r.day))
        assert (r.n_messages, r.n_valid, r.n_empty, r.n_malformed, r.n_missing_content) == (
            c["n_messages"], c["n_valid"], c["n_empty"], c["n_malformed"], c["n_missing_content"])
    assert not want


def test_tenant_type_daily_and_top_keys(spark, odd, plain):
    valid = _valid(plain)
    groups = defaultdict(lambda: [0, set()])
    keys = Counter()
    for (ts, p) in valid.values():
        g = groups[(p["tenant_id"], p["type"], ts.date())]
        g[0] += 1
        if p["id_card"] is not None:
            g[1].add(p["id_card"])
        keys[composite(p["id_card"], p["type"], p["business_number"])] += 1
    got = {(r.tenant_id, r.type, r.day): (r.n_messages, r.n_subjects) for r in jobs.tenant_type_daily(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in groups.items()}
    top = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got_top = [(r.rank, r.composite_key, r.n_messages) for r in jobs.key_activity_top_k(spark, odd).orderBy("rank").collect()]
    assert got_top == [(i + 1, k, n) for i, (k, n) in enumerate(top)]


def test_ingest_day_audit(spark, odd, plain):
    t = pq.read_table(f"{odd}/credit_records.parquet").to_pydict()
    records = Counter(ts.astimezone(timezone.utc).date() for ts, topic in zip(t["timestamp"], t["topic"]) if topic == REPORT)
    per_day = defaultdict(lambda: [0, 0, 0, set()])
    for (topic, _, _), (ts, p, _) in plain.items():
        if topic != REPORT:
            continue
        d = per_day[ts.date()]
        d[0] += 1
        if p["reject_reason"] is None:
            d[1] += 1
            d[3].add(row_key(composite(p["id_card"], p["type"], p["business_number"])))
        else:
            d[2] += 1
    got = {r.day: (r.n_records, r.n_messages, r.n_valid, r.n_rejected, r.n_status, r.n_row_keys) for r in jobs.ingest_day_audit(spark, odd).collect()}
    assert got == {day: (records[day], d[0], d[1], d[2], d[1], len(d[3])) for day, d in per_day.items()}


def test_partition_skew_and_content_duplicates(spark, odd):
    msgs = distinct_messages(odd)
    per_part = Counter((pos[0], pos[1]) for pos in msgs)
    per_topic = Counter(pos[0] for pos in msgs)
    keys = defaultdict(Counter)
    digests = defaultdict(list)
    for pos, (_, key, value) in msgs.items():
        if key:
            keys[(pos[0], pos[1])][key] += 1
        if value is not None:
            digests[hashlib.md5(value.encode("utf-8")).hexdigest()].append(pos)
    for r in jobs.partition_skew(spark, odd).collect():
        part = (r.topic, r.part_id)
        assert r.n_messages == per_part[part]
        assert math.isclose(r.topic_share, per_part[part] / per_topic[r.topic])
        if keys[part]:
            best = min(keys[part].items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
            assert (r.top_key, r.top_key_share) == (best[0], pytest.approx(best[1] / per_part[part]))
        else:
            assert (r.top_key, r.top_key_share) == (None, 0.0)
    want = {d: (len(ps), min(ps)) for d, ps in digests.items() if len(ps) >= 2}
    got = {r.digest: (r.n_positions, (r.topic, r.part_id, r.msg_offset)) for r in jobs.content_duplicates(spark, odd).collect()}
    assert got == want


def test_status_and_tenant_views(spark, odd, plain):
    valid = _valid(plain)
    by_key = defaultdict(list)
    by_row = defaultdict(list)
    triples = defaultdict(set)
    for pos, (ts, p) in valid.items():
        by_key[composite(p["id_card"], p["type"])].append(((ts, pos[1], pos[2]), p))
        rk = row_key(composite(p["id_card"], p["type"], p["business_number"]))
        by_row[rk].append(((ts, pos[1], pos[2]), p))
        triples[rk].add(json.dumps([p["id_card"], p["type"], p["business_number"]], ensure_ascii=False, separators=(",", ":")))
    fan = {r.key: (r.n_events, r.n_business_numbers, r.n_tenants) for r in jobs.status_key_fanout(spark, odd).collect()}
    assert fan == {
        k: (len(v), len({p["business_number"] for _, p in v if p["business_number"] is not None}), len({p["tenant_id"] for _, p in v if p["tenant_id"] is not None}))
        for k, v in by_key.items()
    }
    latest = {r.key: (r.part_id, r.msg_offset, r.n_events, json.loads(r.value)) for r in jobs.latest_status_per_key(spark, odd).collect()}
    for k, v in by_key.items():
        order, p = max(v, key=lambda x: x[0])
        value = {"businessNumber": p["business_number"], "status": "1", "tenantId": p["tenant_id"], "type": p["type"]}
        assert latest[k] == (order[1], order[2], len(v), {a: b for a, b in value.items() if b is not None})
    over = {r.row_key: (r.tenants, r.n_messages, r.last_tenant) for r in jobs.tenant_overwrites(spark, odd).collect()}
    want = {}
    for rk, v in by_row.items():
        tenants = sorted({p["tenant_id"] for _, p in v if p["tenant_id"] is not None}, key=lambda s: s.encode("utf-8"))
        if len(tenants) >= 2:
            want[rk] = (tenants, len(v), max(v, key=lambda x: x[0])[1]["tenant_id"])
    assert over == want
    coll = {r.row_key: (r.n_keys, r.business_keys) for r in jobs.row_key_collisions(spark, odd).collect()}
    assert coll == {rk: (len(t), sorted(t, key=lambda s: s.encode("utf-8"))) for rk, t in triples.items() if len(t) >= 2}


def test_payload_profiles(spark, odd, plain):
    valid = _valid(plain)
    pairs, n_obj, sizes = Counter(), 0, Counter()

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        return "number" if isinstance(v, Num) else "string"

    for _, p in valid.values():
        ex = p["ex_data"]
        if isinstance(ex, dict):
            n_obj += 1
            for k, v in ex.items():
                pairs[(k, kind(v))] += 1
        acc = ex.get("accounts") if isinstance(ex, dict) else None
        sizes[str(len(acc)) if isinstance(acc, list) else ""] += 1
    got = {(r.member, r.json_type): (r.n_messages, r.share) for r in jobs.payload_key_profile(spark, odd).collect()}
    assert got == {k: (n, pytest.approx(n / n_obj)) for k, n in pairs.items()}
    assert {r.n_accounts: r.n_messages for r in jobs.array_size_distribution(spark, odd).collect()} == dict(sizes)


def test_query_notices_and_summary(spark, odd, plain):
    notices = defaultdict(lambda: [0, set()])
    for (ts, p) in _valid(plain, "credit_query_in").values():
        ex = p["ex_data"]
        reason = as_text(ex.get("reason")) if isinstance(ex, dict) else None
        g = notices[(ts.date(), reason)]
        g[0] += 1
        if p["id_card"] is not None:
            g[1].add(p["id_card"])
    got = {(r.day, r.reason): (r.n_notices, r.n_subjects) for r in jobs.query_notices_daily(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in notices.items()}
    for r in jobs.current_report_summary(spark, odd).collect():
        assert r.n_accounts >= 0 and r.total_balance >= 0


def test_approximations_within_bounds(spark, odd, plain):
    valid = _valid(plain)
    subjects = defaultdict(set)
    keys = Counter()
    sizes = defaultdict(list)
    for pos, (ts, p) in valid.items():
        if p["id_card"] is not None:
            subjects[(p["tenant_id"], ts.date())].add(p["id_card"])
        else:
            subjects.setdefault((p["tenant_id"], ts.date()), set())
        keys[composite(p["id_card"], p["type"], p["business_number"])] += 1
        sizes[p["type"]].append(len(plain[pos][2].encode("utf-8")))
    for r in jobs.approx_distinct_subjects(spark, odd).collect():
        exact = len(subjects[(r.tenant_id, r.day)])
        assert abs(r.n_subjects_est - exact) <= max(1, 0.05 * exact)
    n = sum(keys.values())
    heavy = {r.composite_key: r.n_est for r in jobs.approx_heavy_keys(spark, odd).collect()}
    assert {k for k, c in keys.items() if c >= 0.01 * n} <= set(heavy)
    assert all(keys[k] >= 0.005 * n and abs(heavy[k] - keys[k]) <= 0.005 * n for k in heavy)
    for r in jobs.approx_report_size_quantiles(spark, odd).collect():
        vals = sorted(sizes[r.type])
        assert r.n_messages == len(vals) and r.max_size == vals[-1]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_record_decode_audit(spark, odd):
    t = pq.read_table(f"{odd}/credit_records.parquet").to_pydict()
    want = {}
    for i in range(len(t["offset"])):
        pos = (t["topic"][i], t["partition"][i], t["offset"][i])
        for field in ("key", "value"):
            raw = t[field][i]
            if raw is None:
                continue
            try:
                raw.decode("utf-8")
                issue = "byte_order_mark" if raw.startswith(b"\xef\xbb\xbf") else ("empty" if len(raw) == 0 else None)
            except UnicodeDecodeError:
                issue = "invalid_utf8"
            if issue:
                want[(*pos, field)] = (issue, len(raw))
    got = {(r.topic, r.part_id, r.msg_offset, r.field): (r.issue, r.n_bytes) for r in jobs.record_decode_audit(spark, odd).collect()}
    assert got == want


def test_store_jobs(spark, odd, plain):
    store = pq.read_table(f"{odd}/report_store.parquet").to_pydict()
    rows = list(zip(store["row_key"], store["family"], store["qualifier"], store["value"], store["ts"]))
    want = {}
    for rk, fam, qual, value, ts in rows:
        if not (len(rk) == 16 and all(c in "0123456789abcdef" for c in rk)):
            issue = "bad_row_key"
        elif fam != "cf" or qual != "report":
            issue = "not_current_cell"
        elif value.strip() == "":
            issue = "empty_value"
        elif value == "null":
            issue = "null_value"
        elif read_object(value) is None:
            issue = "not_json_object"
        else:
            continue
        want[(rk, fam, qual, ts.replace(tzinfo=None))] = issue
    got = {(r.row_key, r.family, r.qualifier, r.ts): r.issue for r in jobs.store_cell_audit(spark, odd).collect()}
    assert got == want
    # Upsert: message cells replace, other cells keep the newest stored version.
    newest = {}
    for rk, fam, qual, value, ts in rows:
        if (rk, fam, qual) not in newest or ts > newest[(rk, fam, qual)][1]:
            newest[(rk, fam, qual)] = (value, ts)
    written = {}
    for pos, (ts, p) in _valid(plain).items():
        cell = (row_key(composite(p["id_card"], p["type"], p["business_number"])), "cf", "report")
        if cell not in written or (ts, pos[1], pos[2]) > written[cell][0]:
            written[cell] = ((ts, pos[1], pos[2]), to_json(p["ex_data"]))
    got = {(r.row_key, r.family, r.qualifier): r for r in jobs.upsert_reports(spark, odd).collect()}
    assert set(got) == set(newest) | set(written)
    for cell, r in got.items():
        if cell in written:
            assert (r.part_id, r.msg_offset) == written[cell][0][1:]
            assert json.loads(r.report) == json.loads(written[cell][1])
        else:
            assert r.msg_offset is None and r.report == newest[cell][0]
    classes = {r.row_key: r.change_class for r in jobs.report_change_classes(spark, odd).collect()}
    stored = {c[0]: v for c, v in newest.items() if c[1:] == ("cf", "report")}
    incoming = {c[0]: v[1] for c, v in written.items()}
    for rk in set(stored) | set(incoming):
        if rk not in stored:
            assert classes[rk] == "new"
        elif rk not in incoming:
            assert classes[rk] == "store_only"
        else:
            doc = read_object(stored[rk][0]) if stored[rk][0] != "null" else None
            same = stored[rk][0] == "null" and incoming[rk] == "null" or (doc is not None and json.loads(to_json(doc)) == json.loads(incoming[rk]))
            assert classes[rk] == ("unchanged" if same else "changed"), rk


def test_commit_offsets(spark, odd):
    stored = {r.part_id: r.next_offset for r in jobs.stored_offsets(spark, odd).collect()}
    processed = defaultdict(int)
    for (topic, part, off) in distinct_messages(odd, REPORT):
        if stored.get(part) is None or off >= stored[part]:
            processed[part] = max(processed[part], off + 1)
    want = dict(stored)
    want.update(processed)
    got = {r.part_id: r.next_offset for r in jobs.commit_offsets(spark, odd).collect()}
    assert got == want


def _growth_brute_force(cells, store_keys):
    """Per UTC day: writes, bytes, new cells, overwrites and the running cell count."""
    writes, size, first = Counter(), Counter(), {}
    for rk, fam, qual, report, ts in cells:
        day = ts.astimezone(timezone.utc).date()
        writes[day] += 1
        size[day] += sum(len(x.encode("utf-8")) for x in (rk, fam, qual, report) if x is not None)
        key = (rk, fam, qual)
        first[key] = min(first.get(key, ts), ts)
    new = Counter(ts.astimezone(timezone.utc).date() for key, ts in first.items() if key not in store_keys)
    total, out = len(store_keys), {}
    for day in sorted(writes):
        total += new[day]
        out[day] = (writes[day], size[day], new[day], writes[day] - new[day], total)
    return out


def test_store_growth_matches_brute_force(spark, odd):
    from reportflow.operators.cells import report_cells

    cells = [
        (r.row_key, r.family, r.qualifier, r.report, r.ts)
        for r in report_cells(jobs.valid_reports(spark, odd)).select("row_key", "family", "qualifier", "report", "ts").collect()
    ]
    store = pq.read_table(f"{odd}/report_store.parquet").to_pydict()
    store_keys = set(zip(store["row_key"], store["family"], store["qualifier"]))
    want = _growth_brute_force(cells, store_keys)
    got = {r.day: (r.n_writes, r.n_bytes, r.n_new_cells, r.n_overwrites, r.total_cells) for r in jobs.store_growth_by_day(spark, odd).collect()}
    assert got == want and got
