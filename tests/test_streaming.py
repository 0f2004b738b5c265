from pyspark.sql import functions as F

from reportflow import jobs
from reportflow.operators.cells import CELL_COLUMNS


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _expected_ingest(spark, data_dir):
    from reportflow.operators.cells import report_cells
    from reportflow.operators.envelope import parse_messages, valid_messages
    from reportflow.operators.latest import upsert_reports

    cells = report_cells(valid_messages(parse_messages(jobs.resumed_messages(spark, data_dir))))
    return upsert_reports(cells, jobs.read_store(spark, jobs.table(data_dir, "report_store"))).select(*CELL_COLUMNS)


def test_ingest_equals_batch_definition(spark, small):
    _same(jobs.ingest_credit_reports(spark, small), _expected_ingest(spark, small))


def test_restart_after_any_write_equals_clean_run(spark, small):
    expected = _expected_ingest(spark, small)
    for table in ("reports", "status", "offsets"):
        _same(jobs.restart_ingest(spark, small, stop_after=table, stop_batch=1), expected)


def test_restart_leaves_one_status_per_message(spark, small):
    from reportflow.plans.ingest_batch import IngestTables
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    root = work_dir(spark, "restart-status")
    log = f"{root}/log"
    settings = dict(records_path=log, root=root, checkpoint=f"{root}/cp")

    def stop(name, batch_id):
        if name == "status" and batch_id == 2 and not stop.done:
            stop.done = True
            raise RuntimeError("stop")

    stop.done = False
    for _ in land_in_slices(spark, jobs.table(small, "credit_records"), log, 3):
        try:
            jobs.run_ingest(spark, small, after_write=stop, **settings)
        except Exception:
            pass
    assert stop.done
    tables = jobs.run_ingest(spark, small, **settings)
    status = tables.read(spark, "status")
    expected = jobs.status_events(spark, small).join(
        jobs.resumed_messages(spark, small).select("topic", "part_id", "msg_offset"), ["topic", "part_id", "msg_offset"]
    )
    assert status.count() == expected.count()
    assert status.select("topic", "part_id", "msg_offset").distinct().count() == status.count()
    # No new input: a restart writes nothing new.
    before = tables.read(spark, "offsets").count()
    jobs.run_ingest(spark, small, **settings)
    assert tables.read(spark, "offsets").count() == before
    assert isinstance(tables, IngestTables)


def test_backfill_equals_current_reports(spark, small):
    got = jobs.backfill_credit_reports(spark, small)
    want = jobs.current_reports(spark, small)
    _same(got.select("row_key", "report", "ts", "topic", "part_id", "msg_offset"), want.select("row_key", "report", "ts", "topic", "part_id", "msg_offset"))
    assert got.where((F.col("family") != "cf") | (F.col("qualifier") != "report")).count() == 0


def test_stream_views_equal_batch(spark, small):
    _same(jobs.stream_latest_reports(spark, small), jobs.current_reports(spark, small).select("row_key", "report", "ts", "topic", "part_id", "msg_offset"))
    _same(jobs.stream_parse_quarantine(spark, small), jobs.rejected_messages(spark, small))
    _same(jobs.stream_dedupe_positions(spark, small), jobs.read_messages(spark, jobs.table(small, "credit_records")))


def test_stream_windows_match_batch_counts(spark, small):
    from reportflow.functions.timecols import MICROS_PER_MINUTE

    parsed = jobs.parsed_messages(spark, small)
    start = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(10 * MICROS_PER_MINUTE)))
    want = parsed.groupBy("topic", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected")
    )
    got = jobs.stream_reject_rate_windows(spark, small).select("topic", "window_start", "n_messages", "n_rejected")
    _same(got, want)


def test_sessions_brute_force(spark, small):
    from collections import defaultdict

    from records import parsed as plain_parsed

    events = defaultdict(list)
    for _, (ts, p, _) in plain_parsed(small, "credit_report_in").items():
        if p["reject_reason"] is None and p["id_card"] is not None:
            events[p["id_card"]].append((ts, p["type"]))
    want = set()
    for key, evs in events.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() >= 1800:
                want.add((key, cur[0][0], len(cur), len({t for _, t in cur if t is not None})))
                cur = [e]
            else:
                cur.append(e)
        want.add((key, cur[0][0], len(cur), len({t for _, t in cur if t is not None})))
    got = {(r.id_card, r.session_start, r.n_messages, r.n_types) for r in jobs.stream_subject_sessions(spark, small).collect()}
    assert got == want


def test_tenant_hourly_counts_match_batch(spark, small):
    valid = jobs.valid_reports(spark, small)
    windows = valid.select("tenant_id", "id_card", F.window("ts", "1 hour", "10 minutes").alias("w"))
    want = windows.groupBy("tenant_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("id_card").alias("n_subjects")
    )
    _same(jobs.stream_tenant_hourly_counts(spark, small), want)


def test_cold_start_reads_every_later_message(spark, small, tmp_path):
    from reportflow.operators.cells import report_cells
    from reportflow.operators.envelope import parse_messages, valid_messages
    from reportflow.operators.latest import upsert_reports

    # Made up for the test: every seventh record is stamped a month before its neighbours.
    late = F.when(F.col("offset") % 7 == 0, F.col("timestamp") - F.expr("interval 30 days")).otherwise(F.col("timestamp"))
    records = jobs.read_records(spark, jobs.table(small, "credit_records")).withColumn("timestamp", late)
    records.write.parquet(str(tmp_path / "credit_records.parquet"))
    msgs = jobs.read_messages(spark, jobs.table(str(tmp_path), "credit_records"), "credit_report_in")
    ends = {r.part_id: (r.lo, r.hi) for r in msgs.groupBy("part_id").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi")).collect()}
    seen = {p: max([r.msg_offset for r in msgs.where(F.col("part_id") == p).select("msg_offset").collect() if 2 * (r.msg_offset - lo) < hi - lo + 1]) for p, (lo, hi) in ends.items()}
    seen = spark.createDataFrame(list(seen.items()), "part_id int, seen bigint")
    later = msgs.join(seen, "part_id").where(F.col("msg_offset") > F.col("seen")).drop("seen")
    want = upsert_reports(report_cells(valid_messages(parse_messages(later))), None).select(*CELL_COLUMNS)
    assert want.count() > 0
    _same(jobs.cold_start_at_latest(spark, str(tmp_path)), want)


def test_windows_over_several_triggers_are_written_once(spark, small):
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir
    from reportflow.sources.records import stream_records
    from reportflow.streaming.views import read_reject_rate_windows, reject_rate_windows

    root = work_dir(spark, "window-triggers")
    for _ in land_in_slices(spark, jobs.table(small, "credit_records"), f"{root}/log", 3):
        reject_rate_windows(spark, stream_records(spark, f"{root}/log"), root, f"{root}/checkpoint")
    got = read_reject_rate_windows(spark, root)
    assert got.count() == got.select("topic", "window_start").distinct().count()
    assert spark.read.parquet(f"{root}/closed").select("batch_id").distinct().count() > 1
    all_counts = jobs.stream_reject_rate_windows(spark, small)
    # Later slices may hold records beyond the watermark, which may be dropped; no count exceeds the whole.
    both = got.alias("a").join(all_counts.alias("b"), ["topic", "window_start"])
    assert both.count() == got.count() and both.where("a.n_messages > b.n_messages").count() == 0


def test_slices_split_the_log_exactly(spark, odd):
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    path = jobs.table(odd, "credit_records")
    records = jobs.read_records(spark, path)
    out = f"{work_dir(spark, 'slices')}/log"
    counts, latest = [0], {}
    for i in land_in_slices(spark, path, out, 3):
        assert i == len(counts) - 1
        landed = jobs.read_records(spark, out)
        counts.append(landed.count())
        # Every row this slice added lies after all that was landed of its partition before.
        above = sum(1 for r in landed.select("topic", "partition", "offset").collect() if r.offset > latest.get((r.topic, r.partition), -1))
        assert above == counts[-1] - counts[-2]
        latest = {(r.topic, r.partition): r.m for r in landed.groupBy("topic", "partition").agg(F.max("offset").alias("m")).collect()}
    assert len(counts) == 4 and counts == sorted(counts) and counts[-1] == records.count()
    # Every record lands once, repeats included.
    cols = records.columns
    assert jobs.read_records(spark, out).select(*cols).exceptAll(records).count() == 0
    assert records.exceptAll(jobs.read_records(spark, out).select(*cols)).count() == 0


def test_start_offset_commit_replays_last_batch(spark, small):
    ranges = jobs.replay_last_batch_on_restart(spark, small).collect()
    first = [r for r in ranges if r.run == "first"]
    restart = [r for r in ranges if r.run == "restart"]
    assert first and restart
    for part in {r.part_id for r in first}:
        last = max((r for r in first if r.part_id == part), key=lambda r: r.batch_id)
        again = [r for r in restart if r.part_id == part]
        assert min(r.from_offset for r in again) == last.from_offset
        assert max(r.until_offset for r in again) >= last.until_offset


def test_reports_are_the_same_with_compactions_between_batches(spark, small):
    from reportflow.plans.compaction import compact_tables
    from reportflow.plans.ingest_batch import current_reports
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    root = work_dir(spark, "compacted")
    compact_tables(spark, root)  # nothing written yet
    for i in land_in_slices(spark, jobs.table(small, "credit_records"), f"{root}/log", 3):
        tables = jobs.run_ingest(spark, small, records_path=f"{root}/log", root=root)
        if i < 2:
            compact_tables(spark, root)
    store = jobs.read_store(spark, jobs.table(small, "report_store"))
    got = current_reports(spark, tables, store).select(*CELL_COLUMNS)
    # Only the newest snapshot and the batches after it are read.
    held = spark.read.parquet(f"{root}/compactions").agg(F.max("batch_id")).first()[0]
    files = got.inputFiles()
    assert sum("/snapshots/" in f for f in files) > 0
    assert len({f.split("/snapshots/")[1].split("/")[0] for f in files if "/snapshots/" in f}) == 1
    assert held >= 1 and spark.read.parquet(f"{root}/compactions").select("snapshot").distinct().count() == 2
    _same(got, _expected_ingest(spark, small))


def test_messages_count_once_in_the_state_of_hourly_windows(spark, small):
    from reportflow.session import work_dir
    from reportflow.sources.records import stream_records
    from reportflow.streaming.views import TENANT_SUBJECTS, read_windows, tenant_hourly_counts

    root = work_dir(spark, "tenant-slices")
    tenant_hourly_counts(spark, stream_records(spark, jobs.table(small, "credit_records")), root, f"{root}/checkpoint", jobs.REPORT_TOPIC)
    assert read_windows(spark, root, TENANT_SUBJECTS).agg(F.sum("n")).first()[0] == jobs.valid_reports(spark, small).count()


def test_hourly_windows_count_a_subject_once(spark):
    from reportflow.streaming.views import TENANT_SUBJECTS, hourly_windows

    rows = [("T1", 60, "a", 2), ("T1", 80, "a", 1), ("T1", 80, "b", 1), ("T1", 80, None, 4), (None, 60, "a", 1), ("T1", 190, "a", 1)]
    slices = spark.createDataFrame(rows, "tenant_id string, m long, id_card string, n long")
    slices = slices.withColumns({"window_start": F.timestamp_micros(F.col("m") * 60_000_000), "window_end": F.timestamp_micros((F.col("m") + 10) * 60_000_000)})
    want = {}
    for tenant in ("T1", None):
        for start in range(0, 200, 10):
            held = [r for r in rows if r[0] == tenant and start <= r[1] < start + 60]
            if held:
                want[tenant, start] = (sum(r[3] for r in held), len({r[2] for r in held} - {None}))
    found = hourly_windows(slices.select(*[c.split(" ")[0] for c in TENANT_SUBJECTS.split(", ")]))
    assert found.where(F.unix_micros("window_end") - F.unix_micros("window_start") != 3_600_000_000).isEmpty()
    got = found.select("tenant_id", (F.unix_micros("window_start") / 60_000_000).cast("int").alias("start"), "n_messages", "n_subjects").collect()
    assert {(r.tenant_id, r.start): (r.n_messages, r.n_subjects) for r in got} == want and len(got) == len(want)


def test_a_batch_keeps_the_text_of_rejects_only(spark, small):
    from reportflow.plans.backfill import backfill
    from reportflow.session import work_dir

    root = work_dir(spark, "kept-texts")
    tables = backfill(spark, jobs.table(small, "credit_records"), root, jobs.INGEST_GROUP, jobs.REPORT_TOPIC)
    kept = tables.read(spark, "parsed")
    assert kept.where("reject_reason is null and msg_value is not null").isEmpty()
    rejects = jobs.rejected_messages(spark, small).where(F.col("topic") == jobs.REPORT_TOPIC).select("msg_offset", "part_id", "msg_value")
    _same(tables.read(spark, "rejects").select("msg_offset", "part_id", "msg_value"), rejects)
