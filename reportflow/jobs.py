"""Named queries over a folder of tables, one function each, taking ``(spark, data_dir)``.

``data_dir`` holds ``credit_records.parquet`` (the captured log), ``offset_nodes.parquet``
(stored consumer positions), ``report_store.parquet`` (the store before the run) and
``partition_marks.parquet`` (broker watermarks). Every function returns a DataFrame; jobs that
write tables write them under the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions.jsonx import array_size_text, extract_strings as flatten_members, is_json_object
from reportflow.functions.keys import composite_key, digest, row_key
from reportflow.functions.payload import serialize_typed
from reportflow.functions.text import utf8_length
from reportflow.operators import audits, profiles, store as store_ops
from reportflow.operators.cells import CELL_COLUMNS, STATUS_COLUMNS, report_cells as cells_of, status_events as status_of
from reportflow.operators.envelope import (
    PARSED_COLUMNS,
    REJECT_COLUMNS,
    VALID_COLUMNS,
    parse_messages as parse,
    rejected_messages as rejects_of,
    valid_messages as valid_of,
    with_report,
)
from reportflow.operators.latest import current_reports as current_of, latest_per_key as latest_of
from reportflow.operators.latest import reports_as_of as as_of_view, upsert_reports as upsert
from reportflow.session import prepare_session
from reportflow.sources.marks import read_marks, read_store
from reportflow.sources.offsets import load_offsets as load_offsets_of, read_offset_nodes, resume_from_offsets
from reportflow.sources.records import decode_messages as decode, messages as read_messages, read_records

REPORT_TOPIC = "credit_report_in"
QUERY_TOPIC = "credit_query_in"
INGEST_GROUP = "credit_ingest"
POSITION = ["topic", "part_id", "msg_offset"]
# Top-level report members flattened to text, and the output column for each.
REPORT_TEXT_FIELDS = {
    "report_no": "report_no",
    "name": "holder_name",
    "score": "score",
    "grade": "grade",
    "remark": "remark",
    "accounts": "accounts_text",
}


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parsed_messages(spark: SparkSession, data_dir: str, topic: str | None = None, keep_copies: bool = False) -> DataFrame:
    """Every distinct position (optionally of one topic), bound to the envelope.

    With ``keep_copies`` repeated copies of a record stay in; see ``messages``."""
    prepare_session(spark)
    return parse(read_messages(spark, table(data_dir, "credit_records"), topic, keep_copies))


def valid_reports(spark: SparkSession, data_dir: str, topic: str = REPORT_TOPIC, keep_copies: bool = False) -> DataFrame:
    return valid_of(parsed_messages(spark, data_dir, topic, keep_copies))


def once(narrow: DataFrame) -> DataFrame:
    """Each position once. Copies of a record are equal in all columns, so they are removed after
    the columns that a result needs are chosen: only those are shuffled, not the raw messages."""
    return narrow.distinct()


def envelopes(spark: SparkSession, data_dir: str, topic: str | None = REPORT_TOPIC) -> DataFrame:
    """The position, time and envelope fields of every valid message, without its payload."""
    return once(valid_of(parsed_messages(spark, data_dir, topic, keep_copies=True)).select(*VALID_COLUMNS))


def stored_offsets(spark: SparkSession, data_dir: str, group: str = INGEST_GROUP, topic: str = REPORT_TOPIC) -> DataFrame:
    return load_offsets_of(read_offset_nodes(spark, table(data_dir, "offset_nodes")), group, topic)


def resumed_messages(spark: SparkSession, data_dir: str, group: str = INGEST_GROUP, topic: str = REPORT_TOPIC) -> DataFrame:
    msgs = read_messages(spark, table(data_dir, "credit_records"), topic)
    return resume_from_offsets(msgs, stored_offsets(spark, data_dir, group, topic), topic)


# --- decoding and binding -------------------------------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured records as text messages, one per record, copies included."""
    return decode(read_records(spark, table(data_dir, "credit_records")))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct position with its envelope fields and reject reason (or none)."""
    return once(parsed_messages(spark, data_dir, keep_copies=True).select(*PARSED_COLUMNS))


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positions of any topic that carry an envelope with content."""
    return envelopes(spark, data_dir, topic=None)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the positions that cannot be stored, with the first reason that applies, as a
    table under the checkpoint folder, and read it back."""
    from reportflow.plans.snapshots import write_and_read

    rejects = rejects_of(parsed_messages(spark, data_dir, keep_copies=True)).select(*REJECT_COLUMNS)
    return write_and_read(spark, once(rejects), "rejects")


def validate_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct position: is the value exactly one JSON object?"""
    prepare_session(spark)
    msgs = read_messages(spark, table(data_dir, "credit_records"), keep_copies=True)
    return once(msgs.select(*POSITION, is_json_object(F.col("msg_value")).alias("is_json")))


# --- keys -----------------------------------------------------------------------------------


def with_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = envelopes(spark, data_dir, topic=None)
    return valid.select(
        *POSITION,
        composite_key("id_card", "type", "business_number").alias("composite_key"),
        composite_key("id_card", "type").alias("status_key"),
    )


def with_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_messages(spark, table(data_dir, "credit_records"), keep_copies=True)
    return once(msgs.select(*POSITION, digest(F.col("msg_value")).alias("digest")))


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = envelopes(spark, data_dir, topic=None)
    key = composite_key("id_card", "type", "business_number")
    return valid.select(*POSITION, key.alias("composite_key"), row_key(key).alias("row_key"))


# --- cells, status and payloads -------------------------------------------------------------


def report_cells(spark: SparkSession, data_dir: str, family: str = "cf") -> DataFrame:
    return cells_of(valid_reports(spark, data_dir), family).select(*CELL_COLUMNS)


def status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_of(envelopes(spark, data_dir)).select(*STATUS_COLUMNS)


def serialize_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = with_report(valid_of(parsed_messages(spark, data_dir)))
    return valid.select(*POSITION, "report")


def serialize_payload_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_reports(spark, data_dir)
    return valid.select(*POSITION, serialize_typed(F.col("ex_data")).alias("report"))


def extract_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_reports(spark, data_dir)
    return valid.select(*POSITION, *flatten_members(F.col("ex_data"), REPORT_TEXT_FIELDS))


def count_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_reports(spark, data_dir, keep_copies=True)
    sizes = [array_size_text(F.col("ex_data"), name).alias(f"n_{name}") for name in ("accounts", "inquiries")]
    return once(valid.select(*POSITION, *sizes))


# --- latest per key -------------------------------------------------------------------------


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_of(with_report(valid_reports(spark, data_dir)))


def _cells_with_keys(spark: SparkSession, data_dir: str, keep_copies: bool = False) -> DataFrame:
    valid = valid_reports(spark, data_dir, keep_copies=keep_copies)
    return cells_of(valid, keep=["id_card", "type", "business_number", "tenant_id"])


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main question: the current report per person, report type and business number.

    A repeated copy of a record cannot change a latest-by-position pick, so copies are not
    removed first: the raw log is parsed where it is read and never shuffled."""
    cur = current_of(_cells_with_keys(spark, data_dir, keep_copies=True))
    return cur.select("row_key", "id_card", "type", "business_number", "report", "ts", "topic", "part_id", "msg_offset")


def reports_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-03-15 00:00:00+00:00") -> DataFrame:
    cur = as_of_view(_cells_with_keys(spark, data_dir, keep_copies=True), as_of)
    return cur.select("row_key", "report", "ts", "topic", "part_id", "msg_offset")


def upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after every message's cell is written into the exported store."""
    from reportflow.plans.snapshots import write_store_snapshot

    merged = upsert(cells_of(valid_reports(spark, data_dir, keep_copies=True)), read_store(spark, table(data_dir, "report_store")))
    return write_store_snapshot(spark, merged, "reports")


def upsert_last_day(spark: SparkSession, data_dir: str, root: str | None = None, buckets: int = 256) -> DataFrame:
    """Write the reports of the log's last day into a store of buckets, and return the store.

    The exported store is the first version; the upsert rewrites only the buckets it touches."""
    from reportflow.plans.bucket_store import CELLS, BucketedStore
    from reportflow.session import work_dir

    store = BucketedStore(spark, root or work_dir(spark, "bucketed_store"), buckets)
    if not store.folders():
        exported = read_store(spark, table(data_dir, "report_store")).withColumnRenamed("value", "report")
        store.upsert(exported.unionByName(spark.createDataFrame([], CELLS), allowMissingColumns=True))
    records = read_records(spark, table(data_dir, "credit_records")).where(F.col("topic") == REPORT_TOPIC)
    last = records.agg(F.max("timestamp") - F.expr("interval 1 day")).first()[0]
    prepare_session(spark)
    store.upsert(cells_of(valid_of(parse(decode(records.where(F.col("timestamp") > F.lit(last)))))))
    return store.read()


# --- offsets --------------------------------------------------------------------------------


def load_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_offsets_of(read_offset_nodes(spark, table(data_dir, "offset_nodes")))


def known_offsets(spark: SparkSession, data_dir: str, offsets_path: str | None) -> DataFrame:
    """The offsets committed last to ``offsets_path``; those of the node dump where there are none."""
    from reportflow.plans.offset_store import known_offsets as committed_or_stored, read_offsets

    return committed_or_stored(read_offsets(spark, offsets_path) if offsets_path else None, load_offsets(spark, data_dir))


def resume_from_stored_offsets(
    spark: SparkSession, data_dir: str, group: str = INGEST_GROUP, topic: str = REPORT_TOPIC, offsets_path: str | None = None
) -> DataFrame:
    """Messages at or after the group's stored positions; ``offsets_path`` is where
    ``commit_offsets`` wrote."""
    offsets = known_offsets(spark, data_dir, offsets_path).where(F.col("group_id") == group)
    return resume_from_offsets(read_messages(spark, table(data_dir, "credit_records"), topic), offsets, topic)


def resume_landed_log(spark: SparkSession, data_dir: str, group: str = INGEST_GROUP, topic: str = REPORT_TOPIC, n_slices: int = 4) -> DataFrame:
    """Messages at or after the group's stored positions, from a log that landed over time.

    The log arrives in ``n_slices`` slices. An index of the offsets in each file tells which files
    to open."""
    from reportflow.plans.landing import land_in_slices
    from reportflow.plans.offset_index import index_new_files, records_from_offsets
    from reportflow.session import work_dir

    root = work_dir(spark, "landed")
    for _ in land_in_slices(spark, table(data_dir, "credit_records"), f"{root}/log", n_slices):
        index_new_files(spark, f"{root}/log", f"{root}/index")
    offsets = stored_offsets(spark, data_dir, group, topic)
    records = records_from_offsets(spark, f"{root}/index", offsets, topic).where(F.col("topic") == topic)
    return once(resume_from_offsets(decode(records), offsets, topic))


def commit_offsets(
    spark: SparkSession, data_dir: str, group: str = INGEST_GROUP, topic: str = REPORT_TOPIC, offsets_path: str | None = None
) -> DataFrame:
    """Next offset per partition after processing the resumed messages; other groups untouched.

    The offsets are committed to ``offsets_path``, from which the next run resumes; without it,
    to a new folder under the checkpoint root. Only the positions of the log are read."""
    from reportflow.plans.offset_store import commit_after, read_offsets, write_offsets
    from reportflow.session import work_dir

    own = (F.col("group_id") == group) & (F.col("topic") == topic)
    known = known_offsets(spark, data_dir, offsets_path)
    positions = once(read_messages(spark, table(data_dir, "credit_records"), topic, keep_copies=True).select(*POSITION))
    processed = audits.offset_ranges(resume_from_offsets(positions, known.where(own), topic))
    committed = commit_after(known, processed, group, topic)
    path = offsets_path or work_dir(spark, "offsets")
    write_offsets(committed, path)
    return read_offsets(spark, path).where(own)


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = audits.positions(read_records(spark, table(data_dir, "credit_records")))
    return audits.offset_ranges(pos)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_deliveries(read_records(spark, table(data_dir, "credit_records")))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.offset_gaps(audits.positions(read_records(spark, table(data_dir, "credit_records"))))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_records(spark, table(data_dir, "credit_records")).withColumnRenamed("timestamp", "ts")
    return audits.out_of_order_messages(audits.positions(records, ["ts"]))


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = audits.positions(read_records(spark, table(data_dir, "credit_records")))
    return audits.capture_completeness(pos, read_marks(spark, table(data_dir, "partition_marks")))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.sources.offsets import node_parts

    nodes = read_offset_nodes(spark, table(data_dir, "offset_nodes"))
    groups = node_parts(nodes).select("group_id").distinct()
    return audits.consumer_lag(load_offsets_of(nodes), groups, read_marks(spark, table(data_dir, "partition_marks")))


def offset_node_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.offset_node_audit(
        read_offset_nodes(spark, table(data_dir, "offset_nodes")), read_marks(spark, table(data_dir, "partition_marks"))
    )


def record_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.record_decode_audit(read_records(spark, table(data_dir, "credit_records")))


# --- profiles -------------------------------------------------------------------------------


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.reject_summary(once(parsed_messages(spark, data_dir, keep_copies=True).select(*PARSED_COLUMNS)))


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_records(spark, table(data_dir, "credit_records"))
    sized = records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), F.octet_length("value").alias("n_value_bytes"))
    return profiles.messages_per_minute(audits.positions(sized, ["ts", "n_value_bytes"]))


def key_activity_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return profiles.key_activity_top_k(envelopes(spark, data_dir), k)


def tenant_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tenant_type_daily(envelopes(spark, data_dir))


def ingest_day_audit(spark: SparkSession, data_dir: str, topic: str = REPORT_TOPIC) -> DataFrame:
    records = read_records(spark, table(data_dir, "credit_records")).where(F.col("topic") == topic)
    parsed = once(parsed_messages(spark, data_dir, topic, keep_copies=True).select(*PARSED_COLUMNS))
    return profiles.ingest_day_audit(records, parsed)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_reports(spark, data_dir, keep_copies=True)
    members = valid.select(*POSITION, profiles.member_types(F.col("ex_data")).alias("members"))
    return profiles.payload_key_profile(once(members.where(F.col("members").isNotNull())))


def array_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.array_size_distribution(count_arrays(spark, data_dir).select("n_accounts"))


def content_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.content_duplicates(with_digest(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_messages(spark, table(data_dir, "credit_records"), keep_copies=True)
    return profiles.partition_skew(once(msgs.select(*POSITION, "msg_key")))


def query_notices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_reports(spark, data_dir, QUERY_TOPIC, keep_copies=True)
    return profiles.query_notices_daily(once(valid.select(*POSITION, "ts", "id_card", profiles.query_reason(F.col("ex_data")).alias("reason"))))


def status_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.status_key_fanout(status_of(envelopes(spark, data_dir), keep=["business_number", "tenant_id"]))


def tenant_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells_with_keys(spark, data_dir, keep_copies=True)
    return profiles.tenant_overwrites(once(cells.select("row_key", "tenant_id", "ts", *POSITION)))


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.row_key_collisions(_cells_with_keys(spark, data_dir, keep_copies=True))


def latest_status_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.latest_status_per_key(status_of(envelopes(spark, data_dir), keep=["ts"]))


def current_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_reports(spark, data_dir)
    cols = profiles.report_summary_columns(F.try_parse_json(F.col("report")))
    return cur.select("row_key", "id_card", "type", *[c.alias(n) for n, c in cols.items()])


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_subjects(valid_reports(spark, data_dir, keep_copies=True))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.heavy_keys(envelopes(spark, data_dir))


def approx_report_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_reports(spark, data_dir, keep_copies=True)
    return profiles.report_size_quantiles(once(valid.select(*POSITION, "type", utf8_length(F.col("msg_value")).alias("size"))))


def reject_audit_sample(spark: SparkSession, data_dir: str, per_reason: int = 100, seed: int = 7) -> DataFrame:
    from reportflow.operators.sample import sample_per_group

    rejects = once(rejects_of(parsed_messages(spark, data_dir, keep_copies=True)).select(*POSITION, "reject_reason", "msg_value"))
    return sample_per_group(rejects, "reject_reason", per_reason, seed).select(*POSITION, "reject_reason", "msg_value")


def linked_business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.operators.graph import linked_business_clusters as clusters

    return clusters(valid_reports(spark, data_dir, keep_copies=True))


# --- following up on messages ------------------------------------------------------------------


def reports_at_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each credit query notice, the report on its subject that was the latest at that moment.

    The log is parsed once, into a table of notices and reports."""
    from reportflow.operators.followup import reports_at_notices
    from reportflow.plans.snapshots import write_and_read

    valid = valid_of(parsed_messages(spark, data_dir, keep_copies=True)).where(F.col("topic").isin(REPORT_TOPIC, QUERY_TOPIC))
    cells = write_and_read(spark, cells_of(valid, keep=["id_card"]).select(*POSITION, "ts", "id_card", "row_key", "report"), "notices_and_reports")
    notices = once(cells.where(F.col("topic") == QUERY_TOPIC).select(*POSITION, "ts", "id_card"))
    return reports_at_notices(notices, cells.where(F.col("topic") == REPORT_TOPIC))


def resend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subjects whose newest report message was rejected, to ask producers for it again."""
    from reportflow.operators.followup import resend_requests as requests

    parsed = parsed_messages(spark, data_dir, REPORT_TOPIC, keep_copies=True)
    return requests(once(parsed.select(*POSITION, "ts", "msg_key", "reject_reason")))


def grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How report grades move from one report to the next, per report type."""
    from reportflow.operators.followup import grade, grade_migration as migration

    valid = valid_reports(spark, data_dir, keep_copies=True)
    key = row_key(composite_key("id_card", "type", "business_number"))
    return migration(once(valid.select(*POSITION, "ts", "type", key.alias("row_key"), grade(F.col("ex_data")).alias("grade"))))


def report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each new report changed against the one it replaced, per field and account."""
    from reportflow.operators.differences import report_differences as differences_of

    cells = cells_of(valid_reports(spark, data_dir, keep_copies=True)).select("row_key", *POSITION, "ts", "report")
    return differences_of(once(cells))


# --- the report store -----------------------------------------------------------------------


def compact_report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.plans.snapshots import write_and_read

    compacted = store_ops.compact_report_store(read_store(spark, table(data_dir, "report_store")))
    return write_and_read(spark, compacted, "report_store_compacted")


def prune_cell_versions(spark: SparkSession, data_dir: str, max_versions: int = 2) -> DataFrame:
    return store_ops.prune_cell_versions(read_store(spark, table(data_dir, "report_store")), max_versions)


def store_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.plans.snapshots import write_and_read

    prepare_session(spark)
    bad = store_ops.store_cell_audit(read_store(spark, table(data_dir, "report_store")))
    return write_and_read(spark, bad, "store_quarantine")


def report_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_of(_cells_with_keys(spark, data_dir, keep_copies=True))
    return store_ops.report_change_classes(cur, read_store(spark, table(data_dir, "report_store")))


def report_history(
    spark: SparkSession, data_dir: str, sample_fraction: float = 0.01, rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Every write of every row key, numbered in write order, with whether it changed the report.

    Hour buckets of a row key that a sample of the raw records shows holding more than
    ``rows_per_bucket`` writes are cut finer; the sample parses ``sample_fraction`` of the log.
    The numbered writes and the history are written under the checkpoint folder and read back.
    """
    from reportflow.plans.snapshots import write_and_read

    prepare_session(spark)
    records = read_records(spark, table(data_dir, "credit_records")).where(F.col("topic") == REPORT_TOPIC)
    sampled = cells_of(valid_of(parse(decode(records.sample(sample_fraction, seed=17)))))
    hot = store_ops.hot_buckets(sampled, sample_fraction, 3_600_000_000, rows_per_bucket).persist()
    # The numbered writes feed both the rows and the per-bucket summary: they are written once
    # as a table under the checkpoint folder, so the log is parsed once and both readers scan
    # that table, with no dependence on executor-local cache blocks.
    try:
        numbered = write_and_read(spark, store_ops.number_in_buckets(_cells_with_keys(spark, data_dir), 3_600_000_000, hot), "report_history_numbered")
        return write_and_read(spark, store_ops.history_of_numbered(numbered), "report_history")
    finally:
        hot.unpersist()


def report_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_ops.report_store_export(upsert_reports(spark, data_dir))


def store_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell versions, bytes and new cells the ingest adds to the exported store per day."""
    return store_ops.store_growth_by_day(cells_of(valid_reports(spark, data_dir)), read_store(spark, table(data_dir, "report_store")))


# --- landing and publishing -----------------------------------------------------------------


def land_topic_messages(spark: SparkSession, data_dir: str, topic: str = REPORT_TOPIC) -> DataFrame:
    """Land one topic as a messages table, each position once; a rerun writes the same table."""
    from reportflow.plans.snapshots import write_and_read

    return write_and_read(spark, read_messages(spark, table(data_dir, "credit_records"), topic), f"messages_{topic}")


def publish_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one status event per stored message to the status folder and read it back."""
    from reportflow.plans.snapshots import write_and_read

    return write_and_read(spark, status_events(spark, data_dir), "status")


def sent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of status events sent, with message positions named as elsewhere."""
    sent = spark.read.parquet(table(data_dir, "status_sent"))
    return sent.withColumnsRenamed({"partition": "part_id", "offset": "msg_offset"})


def republish_lost_status(spark: SparkSession, data_dir: str, root: str | None = None, after_step=lambda step: None) -> DataFrame:
    """Send the status events that were passed over, and return those sent.

    ``root`` keeps what was sent: a second run with it, or one after a stop midway, sends none twice."""
    from reportflow.plans.outbox import Outbox, StatusFolder, lost_events
    from reportflow.session import work_dir

    root = root or work_dir(spark, "republished")
    outbox = Outbox(spark, f"{root}/outbox", StatusFolder(f"{root}/status"), after_step)
    outbox.recover()
    sent, again = sent_status(spark, data_dir).select(*POSITION), outbox.sent()
    return outbox.send(lost_events(status_events(spark, data_dir), sent if again is None else sent.unionByName(again)))


def status_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status events that more than one run of the job sent, with the key they carry.

    There is a key for every stored message, so both sides of the join are shuffled, however small
    the compressed log looks."""
    sent = sent_status(spark, data_dir).groupBy(*POSITION).agg(
        F.count_distinct("stream_id").alias("n_streams"), F.count("*").alias("n_events"), F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")
    )
    keys = status_events(spark, data_dir).select(*POSITION, "key").hint("merge")
    return sent.where("n_streams > 1").join(keys, POSITION, "left").select(*POSITION, "key", "n_streams", "n_events", "first_sent_at", "last_sent_at")


# --- the ingest ------------------------------------------------------------------------------


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    records_path: str | None = None,
    root: str | None = None,
    checkpoint: str | None = None,
    group: str = INGEST_GROUP,
    topic: str = REPORT_TOPIC,
    commit: str = "until",
    max_files_per_trigger: int | None = None,
    after_write=None,
):
    """Run the streaming ingest over the captured log until it has read everything available.

    Returns the ingest tables. The stored consumer positions of ``group`` seed a new checkpoint.
    """
    from reportflow.plans.ingest_batch import IngestTables
    from reportflow.session import work_dir
    from reportflow.streaming.ingest import run_ingest_files

    root = root or work_dir(spark, "ingest")
    checkpoint = checkpoint or f"{root}/_checkpoint"
    run_ingest_files(
        spark,
        records_path or table(data_dir, "credit_records"),
        root,
        checkpoint,
        group,
        topic,
        stored=stored_offsets(spark, data_dir, group, topic),
        commit=commit,
        max_files_per_trigger=max_files_per_trigger,
        after_write=after_write,
    )
    return IngestTables(root)


def ingest_credit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job itself, streamed: the report table after ingesting the whole captured topic."""
    from reportflow.plans.ingest_batch import current_reports as final_reports

    tables = run_ingest(spark, data_dir)
    store = read_store(spark, table(data_dir, "report_store"))
    return final_reports(spark, tables, store).select(*CELL_COLUMNS)


def backfill_credit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest once over the whole topic into an empty store, with all side outputs."""
    from reportflow.plans.backfill import backfill
    from reportflow.plans.ingest_batch import current_reports as final_reports
    from reportflow.session import work_dir

    tables = backfill(spark, table(data_dir, "credit_records"), work_dir(spark, "backfill"), INGEST_GROUP, REPORT_TOPIC)
    return final_reports(spark, tables, None).select(*CELL_COLUMNS)


class StopAfterWrite(RuntimeError):
    """Raised on purpose to stop an ingest right after one of its writes."""


def restart_ingest(spark: SparkSession, data_dir: str, stop_after: str = "status", stop_batch: int = 1) -> DataFrame:
    """Stop the ingest right after one write of one batch, restart it on the same checkpoint and
    let it finish: the final report table equals an uninterrupted run.

    The log arrives in three slices, one trigger each, so there are several batches to
    stop in."""
    from pyspark.errors import StreamingQueryException

    from reportflow.plans.ingest_batch import IngestTables, current_reports as final_reports
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    root = work_dir(spark, "restart")
    log = f"{root}/log"
    armed = {"on": True}

    def stop_once(name: str, batch_id: int) -> None:
        if armed["on"] and name == stop_after and batch_id == stop_batch:
            armed["on"] = False
            raise StopAfterWrite(f"stopped after writing {name} of batch {batch_id}")

    settings = dict(records_path=log, root=root, checkpoint=f"{root}/checkpoint")
    for _ in land_in_slices(spark, table(data_dir, "credit_records"), log, 3):
        try:
            run_ingest(spark, data_dir, after_write=stop_once, **settings)
        except StreamingQueryException:
            run_ingest(spark, data_dir, **settings)
    store = read_store(spark, table(data_dir, "report_store"))
    return final_reports(spark, IngestTables(root), store).select(*CELL_COLUMNS)


def compact_ingest_tables(spark: SparkSession, data_dir: str, n_parts: int = 2) -> DataFrame:
    """Ingest the log in parts and compact the tables after each but the last: the final report
    table, read from the newest snapshot and the batches after it.

    The log arrives in ``n_parts`` slices; all runs use the same checkpoint."""
    from reportflow.plans.compaction import compact_tables
    from reportflow.plans.ingest_batch import current_reports as final_reports
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    root = work_dir(spark, "compacted")
    for i in land_in_slices(spark, table(data_dir, "credit_records"), f"{root}/log", n_parts):
        tables = run_ingest(spark, data_dir, records_path=f"{root}/log", root=root)
        if i < n_parts - 1:
            compact_tables(spark, root)
    store = read_store(spark, table(data_dir, "report_store"))
    return final_reports(spark, tables, store).select(*CELL_COLUMNS)


def ingest_consumer_groups(spark: SparkSession, data_dir: str, n_turns: int = 2, topic: str = REPORT_TOPIC) -> DataFrame:
    """Let all consumer groups of the node dump ingest the topic in turns, into one set of tables.

    The log arrives in ``n_turns`` slices. In each turn every group runs on a new checkpoint, from
    the offsets it committed itself. Returns what each group read and where it now stands."""
    from reportflow.plans.ingest_batch import committed_offsets
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir
    from reportflow.sources.offsets import node_parts

    root = work_dir(spark, "groups")
    groups = sorted(r.group_id for r in node_parts(read_offset_nodes(spark, table(data_dir, "offset_nodes"))).select("group_id").distinct().collect())
    for turn in land_in_slices(spark, table(data_dir, "credit_records"), f"{root}/log", n_turns):
        for i, group in enumerate(groups):
            tables = run_ingest(spark, data_dir, f"{root}/log", root, f"{root}/checkpoints/{i}-{turn}", group, topic)
    keys = ["group_id", "topic", "part_id"]
    runs = tables.read(spark, "offsets").select("stream_id", "group_id").distinct()
    read = tables.read(spark, "ranges").join(runs, "stream_id").groupBy(*keys).agg(F.min("from_offset").alias("from_offset"), F.sum("n_messages").alias("n_messages"))
    in_log = read_records(spark, table(data_dir, "credit_records")).where(F.col("topic") == topic).select("topic", F.col("partition").alias("part_id")).distinct()
    every = in_log.select(F.explode(F.array(*map(F.lit, groups))).alias("group_id"), "topic", "part_id")
    stored = load_offsets(spark, data_dir).where(F.col("topic") == topic).select(*keys)
    reached = committed_offsets(spark, tables).where(F.col("topic") == topic)
    rows = every.unionByName(stored).distinct().join(read, keys, "left").join(reached, keys, "left")
    return rows.select(*keys, "from_offset", "next_offset", F.coalesce("n_messages", F.lit(0)).alias("n_messages"))


def stream_batch_progress(spark: SparkSession, data_dir: str, n_triggers: int = 4) -> DataFrame:
    """Per trigger, the offset range each partition advanced and the messages it processed.

    The log arrives in ``n_triggers`` slices, each read by one trigger."""
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    root = work_dir(spark, "progress")
    log = f"{root}/log"
    for _ in land_in_slices(spark, table(data_dir, "credit_records"), log, n_triggers):
        tables = run_ingest(spark, data_dir, records_path=log, root=root)
    ranges = tables.read(spark, "ranges")
    return ranges.select("batch_id", "topic", "part_id", "from_offset", "until_offset", "n_messages")


def replay_last_batch_on_restart(spark: SparkSession, data_dir: str, n_triggers: int = 3) -> DataFrame:
    """Commit each batch's start offset, as the original job does, then restart on a new
    checkpoint: every partition's last batch is read again. Returns the offset ranges of both
    runs, labelled ``first`` and ``restart``; the restart's ranges are the replayed batches.

    The first run reads the log as it arrives in ``n_triggers`` slices; the restart finds
    the whole log."""
    from reportflow.plans.ingest_batch import IngestTables, stream_id_of
    from reportflow.plans.landing import land_in_slices
    from reportflow.session import work_dir

    root = work_dir(spark, "replay")
    log = f"{root}/log"
    runs = {}
    settings = dict(records_path=log, root=root, commit="from")
    for _ in land_in_slices(spark, table(data_dir, "credit_records"), log, n_triggers):
        run_ingest(spark, data_dir, checkpoint=f"{root}/checkpoint-first", **settings)
    runs[stream_id_of(spark, f"{root}/checkpoint-first")] = "first"
    run_ingest(spark, data_dir, checkpoint=f"{root}/checkpoint-restart", **settings)
    runs[stream_id_of(spark, f"{root}/checkpoint-restart")] = "restart"
    label = F.create_map(*[F.lit(x) for kv in runs.items() for x in kv])
    return IngestTables(root).read(spark, "ranges").select(
        label[F.col("stream_id")].alias("run"), "batch_id", "topic", "part_id", "from_offset", "until_offset", "n_messages"
    )


def cold_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start with no stored offsets at the end of the log, as the original job does: only
    messages appended after the start are stored. The log is landed in two slices, by offset; the
    newer slice is appended after the start. Returns the report table of the run."""
    from reportflow.plans.ingest_batch import IngestTables, current_reports as final_reports
    from reportflow.plans.landing import land_in_slices, latest_offsets
    from reportflow.session import work_dir
    from reportflow.streaming.ingest import run_ingest_files

    root = work_dir(spark, "cold_start")
    log, checkpoint = f"{root}/log", f"{root}/checkpoint"
    start = None
    for i in land_in_slices(spark, table(data_dir, "credit_records"), log, 2):
        if i == 0:
            start = latest_offsets(read_records(spark, log), INGEST_GROUP, REPORT_TOPIC)
        run_ingest_files(spark, log, root, checkpoint, INGEST_GROUP, REPORT_TOPIC, stored=start)
    return final_reports(spark, IngestTables(root), None).select(*CELL_COLUMNS)


# --- streaming views -------------------------------------------------------------------------


def _stream_run(spark: SparkSession, data_dir: str, name: str):
    from reportflow.session import work_dir
    from reportflow.sources.records import stream_records

    root = work_dir(spark, name)
    return root, f"{root}/checkpoint", stream_records(spark, table(data_dir, "credit_records"))


def stream_dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.sources.records import MESSAGE_COLUMNS
    from reportflow.streaming.views import dedupe_positions

    root, checkpoint, records = _stream_run(spark, data_dir, "dedupe")
    dedupe_positions(spark, records, f"{root}/messages", checkpoint)
    return spark.read.parquet(f"{root}/messages").select(*MESSAGE_COLUMNS)


def stream_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.streaming.views import parse_quarantine

    root, checkpoint, records = _stream_run(spark, data_dir, "quarantine")
    parse_quarantine(spark, records, root, checkpoint)
    return spark.read.parquet(f"{root}/quarantine").select(*REJECT_COLUMNS)


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.streaming.views import latest_reports, read_latest_reports

    root, checkpoint, records = _stream_run(spark, data_dir, "latest_reports")
    latest_reports(spark, records, root, checkpoint, REPORT_TOPIC)
    return read_latest_reports(spark, root)


def stream_reject_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.streaming.views import read_reject_rate_windows, reject_rate_windows

    root, checkpoint, records = _stream_run(spark, data_dir, "reject_rates")
    reject_rate_windows(spark, records, root, checkpoint)
    return read_reject_rate_windows(spark, root)


def stream_tenant_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.streaming.views import read_tenant_hourly_counts, tenant_hourly_counts

    root, checkpoint, records = _stream_run(spark, data_dir, "tenant_hourly")
    tenant_hourly_counts(spark, records, root, checkpoint, REPORT_TOPIC)
    return read_tenant_hourly_counts(spark, root)


def stream_subject_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from reportflow.streaming.views import read_subject_sessions, subject_sessions

    root, checkpoint, records = _stream_run(spark, data_dir, "sessions")
    subject_sessions(spark, records, root, checkpoint, REPORT_TOPIC)
    return read_subject_sessions(spark, root)
