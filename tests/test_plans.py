from reportflow import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_reads_json_once_and_stays_in_jvm(spark, small):
    plan = _plan(jobs.valid_reports(spark, small))
    assert plan.count("from_json") <= 2  # the strict read and the trailing-comma retry, once each
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_topic(spark, small):
    plan = jobs.offset_ranges(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "value" not in plan.split("ReadSchema")[-1].split("\n")[0]
    plan = _plan(jobs.valid_reports(spark, small))
    assert "EqualTo(topic,credit_report_in)" in plan


def test_slice_bounds_reach_the_scan(spark, small):
    from reportflow.plans.landing import log_slice, slice_cuts

    records = jobs.read_records(spark, jobs.table(small, "credit_records"))
    cuts = slice_cuts(records, 3)
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = _plan(log_slice(records, cuts, 3, 1))
    finally:
        spark.conf.set(key, before)
    pushed = plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(offset," in pushed and "LessThan(offset," in pushed


def test_copies_are_dropped_without_sorting_or_shuffling_messages(spark, small):
    plan = _plan(jobs.read_messages(spark, jobs.table(small, "credit_records")))
    assert "Aggregate" not in plan and "Exchange hashpartitioning" not in plan and "Sort" not in plan
    assert "BroadcastHashJoin" in plan


def test_batch_writer_hooks(spark, small, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from reportflow.operators.envelope import parse_messages
    from reportflow.plans.ingest_batch import BatchWriter, IngestTables, read_or_none

    records = jobs.read_records(spark, jobs.table(small, "credit_records")).where(F.col("topic") == jobs.REPORT_TOPIC).distinct()
    seen = {}

    def upper_tenant(msgs):
        return parse_messages(msgs).withColumn("tenant_id", F.upper("tenant_id"))

    def count_valid(valid, batch_id):
        seen[batch_id] = (valid.count(), valid.where(F.col("tenant_id") != F.upper("tenant_id")).count())

    tables = IngestTables(str(tmp_path / "ok"))
    BatchWriter(tables, "g", jobs.REPORT_TOPIC, transform=upper_tenant, sink=count_valid)(records, 0)
    assert seen[0] == (jobs.valid_reports(spark, small).count(), 0)
    assert read_or_none(spark, tables.batch_path("offsets", "batch", 0)) is not None

    def failing(valid, batch_id):
        raise RuntimeError("sink down")

    tables = IngestTables(str(tmp_path / "failed"))
    with pytest.raises(RuntimeError):
        BatchWriter(tables, "g", jobs.REPORT_TOPIC, sink=failing)(records, 0)
    assert read_or_none(spark, tables.batch_path("offsets", "batch", 0)) is None
    assert read_or_none(spark, tables.batch_path("status", "batch", 0)) is not None


def test_staged_parse_writes_the_same_tables(spark, small):
    from pyspark.sql import functions as F

    from reportflow.plans.ingest_batch import TABLES, BatchWriter, IngestTables
    from reportflow.session import work_dir

    records = jobs.read_records(spark, jobs.table(small, "credit_records")).where(F.col("topic") == jobs.REPORT_TOPIC).distinct()
    out = {}
    for staged in (False, True):
        tables = IngestTables(work_dir(spark, f"staged-{staged}"))
        BatchWriter(tables, "g", jobs.REPORT_TOPIC, stream_id="s", stage_parsed=staged)(records, 0)
        out[staged] = tables
    assert out[True].read(spark, "parsed") is not None and out[False].read(spark, "parsed") is None
    for name in TABLES:
        a, b = out[False].read(spark, name), out[True].read(spark, name)
        if name == "offsets":
            a, b = a.drop("committed_at"), b.drop("committed_at")
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_reports_do_not_shuffle_the_raw_log(spark, small):
    # Copies of a record cannot change a latest pick, so no aggregate is keyed on the raw
    # record bytes: the only hash shuffle is the one on the row key.
    plan = _plan(jobs.current_reports(spark, small))
    assert "hashpartitioning(row_key" in plan
    assert plan.count("hashpartitioning(") == 1


def test_narrow_results_do_not_shuffle_the_messages(spark, small):
    for query in (
        jobs.partition_skew, jobs.ingest_day_audit, jobs.tenant_overwrites, jobs.query_notices_daily,
        jobs.approx_report_size_quantiles, jobs.approx_heavy_keys,
    ):
        exchanges = [line for line in _plan(query(spark, small)).splitlines() if "Exchange hashpartitioning" in line]
        assert exchanges and not any("value#" in line for line in exchanges), query.__name__


def test_whole_messages_are_not_shuffled_to_drop_copies(spark, small):
    for query in (jobs.report_cells, jobs.serialize_payload, jobs.serialize_payload_typed, jobs.extract_strings, jobs.resume_from_stored_offsets):
        wide = [line for line in _plan(query(spark, small)).splitlines() if "Exchange hashpartitioning" in line and "zk_path" not in line]
        assert not wide, (query.__name__, wide)


def test_one_copy_of_each_record_is_kept(spark, odd, tmp_path):
    from reportflow.sources.records import distinct_records, read_records

    log = read_records(spark, f"{odd}/credit_records.parquet")
    log.unionByName(log.sample(0.3, seed=5)).repartition(5).write.parquet(str(tmp_path / "log"))
    kept = distinct_records(read_records(spark, str(tmp_path / "log")))
    assert kept.columns == log.columns
    assert kept.exceptAll(log.distinct()).isEmpty() and log.distinct().exceptAll(kept).isEmpty()


def test_heavy_keys_read_the_log_once(spark, small):
    assert _plan(jobs.approx_heavy_keys(spark, small)).count("FileScan") == 1


def test_merged_store_can_be_merged_again(spark, small):
    from reportflow.operators.cells import report_cells
    from reportflow.operators.latest import upsert_reports

    once = jobs.upsert_reports(spark, small)
    again = upsert_reports(report_cells(jobs.valid_reports(spark, small)).limit(0), once)
    columns = ["row_key", "family", "qualifier", "report", "ts"]
    assert once.count() == again.count()
    assert once.select(*columns).exceptAll(again.select(*columns)).count() == 0


def test_next_run_resumes_from_committed_offsets(spark, small, tmp_path):
    path = str(tmp_path / "offsets")
    assert jobs.resume_from_stored_offsets(spark, small, offsets_path=path).count() > 0
    first = jobs.commit_offsets(spark, small, offsets_path=path).collect()
    assert jobs.resume_from_stored_offsets(spark, small, offsets_path=path).count() == 0
    assert sorted(jobs.commit_offsets(spark, small, offsets_path=path).collect()) == sorted(first)


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    import pytest

    from reportflow.plans.snapshots import read_or_none

    assert read_or_none(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_or_none(spark, str(tmp_path / "bad"))


def test_kafka_options_and_records(spark):
    import json

    from reportflow.sources.records import kafka_resume_offsets, kafka_sink_options, kafka_status_records

    schema = "group_id string, topic string, part_id int, next_offset bigint"
    offsets = spark.createDataFrame([("g", "t", 0, 7), ("g", "t", 1, None), ("h", "t", 0, 9)], schema)
    assert json.loads(kafka_resume_offsets(offsets, "g", "t")) == {"t": {"0": 7, "1": -2}}
    assert kafka_resume_offsets(offsets, "new", "t") == "latest"
    assert kafka_sink_options("host:9092", "out")["topic"] == "out"
    status = spark.createDataFrame([("k", "\u00e9", "t", 0, 1)], "key string, value string, topic string, part_id int, msg_offset bigint")
    row = kafka_status_records(status).first()
    assert (bytes(row.key), bytes(row.value)) == (b"k", "\u00e9".encode())


def test_deliveries_gather_no_table_in_memory(spark):
    from reportflow.streaming.views import deliveries

    announced = spark.createDataFrame([("T1", "a", 2), (None, "a", 1)], "tenant_id string, row_key string, n_events bigint")
    reports = spark.createDataFrame([("a", "{}", "T1")], "row_key string, report string, tenant_id string")
    found = deliveries(announced, reports)
    assert "Broadcast" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {("T1", "a", "{}", 2, False), (None, "a", "{}", 1, True)}


def test_parsed_messages_are_not_taken_for_tiny(spark, small):
    size = lambda df: df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    log = jobs.read_messages(spark, jobs.table(small, "credit_records"), keep_copies=True).select(*jobs.POSITION)
    # The position and the key are wider than the position alone.
    assert size(jobs.status_events(spark, small).select(*jobs.POSITION, "key")) > size(log)


def test_redeliveries_gather_no_table_in_memory(spark, small):
    assert "Broadcast" not in _plan(jobs.status_redeliveries(spark, small))
