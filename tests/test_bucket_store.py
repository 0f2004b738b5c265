"""The bucketed report store, against the upsert that rewrites the whole store."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reportflow import jobs
from reportflow.operators.cells import CELL_COLUMNS
from reportflow.operators.latest import upsert_reports
from reportflow.plans.bucket_store import BucketedStore


def _files(root) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_equals_a_full_upsert(spark, small, tmp_path):
    got = jobs.upsert_last_day(spark, small, str(tmp_path), 8)
    cells = jobs.report_cells(spark, small)
    last = jobs.read_records(spark, jobs.table(small, "credit_records")).where(F.col("topic") == jobs.REPORT_TOPIC).agg(F.max("timestamp") - F.expr("interval 1 day")).first()[0]
    recent = cells.where(F.col("ts") > F.lit(last))
    assert 0 < recent.count() < cells.count()
    _same(got.select(*CELL_COLUMNS), upsert_reports(recent, jobs.read_store(spark, jobs.table(small, "report_store"))).select(*CELL_COLUMNS))


def test_only_touched_buckets_are_rewritten(spark, small, tmp_path):
    cells = jobs.report_cells(spark, small)
    store = BucketedStore(spark, str(tmp_path), 16)
    store.upsert(cells)
    before, folders = _files(tmp_path), store.folders()
    one = cells.limit(1).withColumns({"ts": F.col("ts") + F.expr("interval 90 days"), "report": F.lit("{}")})
    touched = store.upsert(one)
    after = store.folders()
    assert len(touched) == 1 and [b for b in folders if after[b] != folders[b]] == touched
    assert all(_files(tmp_path)[f] == t for f, t in before.items())
    assert store.read().where("report = '{}'").count() == 1 + jobs.current_reports(spark, small).where("report = '{}'").join(one, "row_key", "left_anti").count()
    # Older messages that come again change nothing.
    want = store.read().collect()
    store.upsert(cells)
    assert sorted(map(str, store.read().collect())) == sorted(map(str, want))


def test_a_stopped_upsert_leaves_the_old_version(spark, small, tmp_path, monkeypatch):
    cells = jobs.report_cells(spark, small)
    store = BucketedStore(spark, str(tmp_path), 4)
    assert store.upsert(cells.limit(0)) == [] and store.read().count() == 0
    store.upsert(cells.where("part_id = 0"))
    want = sorted(map(str, store.read().collect()))

    def stop(number, content):
        raise InterruptedError

    monkeypatch.setattr(store.manifests, "add", stop)
    with pytest.raises(InterruptedError):
        store.upsert(cells)
    again = BucketedStore(spark, str(tmp_path), 99)  # the number of buckets comes from the store
    assert again.buckets == 4 and sorted(map(str, again.read().collect())) == want
    again.upsert(cells)
    with pytest.raises(RuntimeError):
        again.manifests.add(1, {})
    _same(again.read().select(*CELL_COLUMNS), upsert_reports(cells, None))
