"""Read offsets as ranges, and several consumer groups on one set of tables."""

import random

import pytest
from pyspark.sql import functions as F

from reportflow import jobs
from reportflow.plans import seen_offsets as so

POS = "topic string, part_id int, msg_offset bigint"


@pytest.mark.parametrize(("block", "run"), [(4, 16), (so.BLOCK, so.RUN)])
def test_ranges_equal_a_set_of_offsets(spark, monkeypatch, block, run):
    monkeypatch.setattr(so, "BLOCK", block)
    monkeypatch.setattr(so, "RUN", run)
    draw, seen, known = random.Random(3), so.nothing_seen(spark), set()
    for step in range(4):
        batch = [(draw.choice("ab"), draw.randrange(2), draw.randrange(25 * step, 25 * step + 40)) for _ in range(60)]
        batch += [("a", 0, 1), ("c", 5, step)]  # a copy that comes back much later, and a run without gaps
        rows = spark.createDataFrame(batch, POS)
        new = {tuple(r) for r in so.unseen(rows, so.ranges_to_check(seen, rows)).collect()}
        assert new == set(batch) - known
        known |= set(batch)
        seen = spark.createDataFrame(so.with_positions(seen, rows).collect(), so.SEEN_SCHEMA)
        ranges = [tuple(r) for r in seen.collect()]
        assert {(t, p, o) for t, p, a, b in ranges for o in range(a, b)} == known
        # As few ranges as there are runs.
        assert len(ranges) == sum((t, p, o - 1) not in known for t, p, o in known)
    assert ("c", 5, 0, 4) in ranges


def test_late_copies_are_dropped_and_state_follows_gaps(spark, small):
    from reportflow.plans.ingest_batch import BatchWriter, IngestTables
    from reportflow.session import work_dir

    records = jobs.read_records(spark, jobs.table(small, "credit_records")).where(F.col("topic") == jobs.REPORT_TOPIC).distinct()
    tables = IngestTables(work_dir(spark, "late-copies"))
    write = BatchWriter(tables, "g", jobs.REPORT_TOPIC)
    write(records.where("offset < 60"), 0)
    write(records.where("offset >= 60").unionByName(records.where("offset % 9 = 0")), 1)
    write(records, 2)
    positions = ["topic", "part_id", "msg_offset"]
    status = tables.read(spark, "status")
    assert status.count() == status.select(*positions).distinct().count() == jobs.status_events(spark, small).count()
    assert tables.read(spark, "ranges").agg(F.sum("n_messages")).first()[0] == records.count()
    assert tables.read(spark, "ranges").where("batch_id = 2").count() == 0
    gaps = jobs.offset_gaps(spark, small).where(F.col("topic") == jobs.REPORT_TOPIC).count()
    partitions = records.select("partition").distinct().count()
    assert tables.read(spark, "seen").where("batch_id = 2").count() == gaps + partitions


def test_groups_in_turns_read_as_if_alone(spark, small):
    found = {(r.group_id, r.part_id): (r.from_offset, r.next_offset, r.n_messages) for r in jobs.ingest_consumer_groups(spark, small).collect()}
    stored = {(r.group_id, r.part_id): r.next_offset for r in jobs.load_offsets(spark, small).where(F.col("topic") == jobs.REPORT_TOPIC).collect()}
    groups = {r.group_id for r in jobs.load_offsets(spark, small).select("group_id").distinct().collect()}
    log = {}
    for r in jobs.read_messages(spark, jobs.table(small, "credit_records"), jobs.REPORT_TOPIC).select("part_id", "msg_offset").collect():
        log.setdefault(r.part_id, []).append(r.msg_offset)
    want = {}
    for key in {(g, p) for g in groups for p in log} | set(stored):
        start = stored.get(key)
        read = [o for o in log.get(key[1], []) if start is None or o >= start]
        want[key] = (min(read), max(read) + 1, len(read)) if read else (None, start, 0)
    assert found == want


def test_a_commit_leaves_other_groups_where_they_are(spark, small, tmp_path):
    path = str(tmp_path / "offsets")
    other = spark.createDataFrame([("other", jobs.REPORT_TOPIC, 0, 50), (jobs.INGEST_GROUP, "elsewhere", 0, 7)], "group_id string, topic string, part_id int, next_offset bigint")
    from reportflow.plans.offset_store import read_offsets, write_offsets

    write_offsets(other, path)
    first = jobs.commit_offsets(spark, small, offsets_path=path)
    assert first.exceptAll(jobs.commit_offsets(spark, small)).count() == 0 and first.count() > 0
    write_offsets(other.withColumn("next_offset", F.col("next_offset") + 1), path)
    jobs.commit_offsets(spark, small, offsets_path=path)
    kept = read_offsets(spark, path)
    assert {(r.group_id, r.topic): r.next_offset for r in kept.where("group_id = 'other' or topic = 'elsewhere'").collect()} == {("other", jobs.REPORT_TOPIC): 51, (jobs.INGEST_GROUP, "elsewhere"): 8}


def test_compaction_changes_no_read(spark, small):
    from reportflow.plans.compaction import compact_tables
    from reportflow.plans.ingest_batch import committed_offsets, current_reports
    from reportflow.session import work_dir

    root = work_dir(spark, "compaction")
    tables = jobs.run_ingest(spark, small, root=root)
    rows = lambda: (sorted(map(str, current_reports(spark, tables, None).collect())), sorted(map(str, committed_offsets(spark, tables).collect())))
    before = rows()
    # A compaction that stopped before it was recorded.
    committed_offsets(spark, tables).write.parquet(f"{root}/snapshots/stopped/offsets")
    assert rows() == before
    assert compact_tables(spark, root)
    assert rows() == before
    assert not compact_tables(spark, root)
    assert any("/snapshots/" in f for f in committed_offsets(spark, tables).inputFiles())


def test_ingest_with_a_compaction_midway(spark, small):
    want = jobs.ingest_credit_reports(spark, small)
    got = jobs.compact_ingest_tables(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
