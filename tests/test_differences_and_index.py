"""Differences between reports, and choosing files by their offsets."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reportflow import jobs
from reportflow.operators.differences import _read, _written, differences


def _apply(report, changes):
    """The report after all changes; accounts are kept by number where the paths name them."""
    for path, old, new in changes:
        if path == "":
            return json.loads(new)
        *above, last = [p.replace("~1", "/").replace("~0", "~") for p in path.split("/")[1:]]
        place = report
        for depth, name in enumerate(above):
            if depth == 0 and name == "accounts" and isinstance(place[name], list):
                place[name] = {x["acct_no"]: x for x in place[name]}
            place = place[name]
        if new is None:
            del place[last]
        else:
            place[last] = json.loads(new)
    return report


def _unordered(report):
    """The report with accounts by number, to compare without their order."""
    if isinstance(report, dict) and isinstance(report.get("accounts"), list):
        accounts = report["accounts"]
        if all(isinstance(x, dict) and isinstance(x.get("acct_no"), str) for x in accounts) and len({x["acct_no"] for x in accounts}) == len(accounts):
            report = report | {"accounts": {x["acct_no"]: x for x in accounts}}
    return report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_turn_each_report_into_the_next(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    changes = defaultdict(list)
    for r in jobs.report_differences(spark, data_dir).collect():
        changes[r.topic, r.part_id, r.msg_offset].append((r.path, r.old_value, r.new_value))
    writes = defaultdict(list)
    for r in jobs.report_cells(spark, data_dir).distinct().collect():
        writes[r.row_key].append((r.ts, r.part_id, r.msg_offset, r.topic, r.report))
    compared = 0
    for rows in writes.values():
        rows.sort()
        for before, after in zip(rows, rows[1:]):
            own = changes.pop((after[3], after[1], after[2]), [])
            assert _unordered(_apply(json.loads(before[4]), own)) == _unordered(json.loads(after[4]))
            compared += bool(own)
    assert compared and not changes


@pytest.mark.parametrize(
    ("old", "new", "want"),
    [
        ('{"a":1,"b":[1,2]}', '{"b":[1.0,2],"a":1e0}', []),
        ('{"a":1}', '{"a":true}', [("/a", "1", "true")]),
        ('{"a/b":{"c~":null}}', '{"a/b":{}}', [("/a~1b/c~0", "null", None)]),
        ("null", '{"a":1}', [("", "null", '{"a":1}')]),
        ('{"accounts":[{"acct_no":"1","x":1},{"acct_no":"2"}]}', '{"accounts":[{"acct_no":"3"},{"acct_no":"1","x":2}]}', [("/accounts/1/x", "1", "2"), ("/accounts/2", '{"acct_no":"2"}', None), ("/accounts/3", None, '{"acct_no":"3"}')]),
        ('{"accounts":[{"acct_no":"1"},{"acct_no":"1"}]}', '{"accounts":[]}', [("/accounts", '[{"acct_no":"1"},{"acct_no":"1"}]', "[]")]),
        ('{"x":{"accounts":[{"acct_no":"1"}]}}', '{"x":{"accounts":[]}}', [("/x/accounts", '[{"acct_no":"1"}]', "[]")]),
        ('{"n":12345678901234567890.10}', '{"n":12345678901234567890.20}', [("/n", "12345678901234567890.10", "12345678901234567890.20")]),
    ],
)
def test_single_differences(old, new, want):
    assert [(p, _written(a), _written(b)) for p, a, b in differences(_read(old), _read(new))] == want


def test_resuming_opens_only_the_last_files(spark, small, tmp_path):
    from reportflow.plans.landing import land_in_slices
    from reportflow.plans.offset_index import files_to_read, index_new_files

    log, index = str(tmp_path / "log"), str(tmp_path / "index")
    for _ in land_in_slices(spark, jobs.table(small, "credit_records"), log, 4):
        index_new_files(spark, log, index)
    records = jobs.read_records(spark, log)
    ends = records.groupBy("topic", F.col("partition").alias("part_id")).agg(F.max("offset").alias("next_offset"))
    near_end = files_to_read(spark, index, ends, jobs.REPORT_TOPIC)
    assert 0 < len(near_end) <= len(records.inputFiles()) / 2
    assert len(files_to_read(spark, index, ends.limit(0), jobs.REPORT_TOPIC)) == len(records.inputFiles())
    assert files_to_read(spark, index, ends.withColumn("next_offset", F.col("next_offset") + 1), jobs.REPORT_TOPIC) == []
    rows = spark.read.parquet(index).count()
    index_new_files(spark, log, index)
    assert spark.read.parquet(index).count() == rows
    got, want = jobs.resume_landed_log(spark, small), jobs.resume_from_stored_offsets(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
