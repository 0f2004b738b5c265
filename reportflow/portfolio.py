"""Named queries on what the stored reports say: accounts, lenders, subjects and their store keys.

Like those in ``jobs``, each takes ``(spark, data_dir)`` and returns a DataFrame; tables are written
under the session's checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions.keys import composite_key, row_key
from reportflow.jobs import POSITION, QUERY_TOPIC, REPORT_TOPIC, load_offsets, once, parsed_messages, status_events, table, valid_reports
from reportflow.operators import accounts, legacy, subjects
from reportflow.operators.cells import BUSINESS_KEY, DEFAULT_FAMILY, REPORT_QUALIFIER, report_cells
from reportflow.operators.envelope import valid_messages
from reportflow.operators.latest import WRITE_ORDER, latest_by, upsert_reports
from reportflow.operators.profiles import report_summary_columns
from reportflow.plans.snapshots import write_and_read, write_table
from reportflow.session import prepare_session, work_dir
from reportflow.sources.marks import read_marks, read_store
from reportflow.sources.offsets import node_parts, read_offset_nodes, start_positions


def _row_key() -> F.Column:
    return row_key(composite_key(*BUSINESS_KEY)).alias("row_key")


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of every current report as a table, to analyse lenders, balances and arrears."""
    cells = report_cells(valid_reports(spark, data_dir, keep_copies=True))
    store = upsert_reports(cells, read_store(spark, table(data_dir, "report_store")))
    current = store.where((F.col("family") == DEFAULT_FAMILY) & (F.col("qualifier") == REPORT_QUALIFIER))
    return write_and_read(spark, accounts.report_accounts(current), "accounts")


def lender_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's accounts, balance and overdue accounts at the end of every day with a report."""
    reports = valid_reports(spark, data_dir, keep_copies=True).select(_row_key(), *WRITE_ORDER, "ex_data")
    return accounts.lender_exposure_daily(write_and_read(spark, accounts.accounts_by_day(reports), "accounts_by_day"))


def subject_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total debt, worst arrears, lowest score and credit queries of every subject.

    The log is parsed once, into a narrow table of reports and query notices."""
    valid = valid_messages(parsed_messages(spark, data_dir, keep_copies=True)).where(F.col("topic").isin(REPORT_TOPIC, QUERY_TOPIC))
    summary = report_summary_columns(F.col("ex_data"))
    brief = valid.select(*POSITION, "ts", "id_card", _row_key(), *[summary[c].alias(c) for c in subjects.SUMMARY])
    brief = write_and_read(spark, brief, "report_summaries")
    queries = once(brief.where(F.col("topic") == QUERY_TOPIC).select(*POSITION, "ts", "id_card"))
    return subjects.subject_credit_profile(brief.where(F.col("topic") == REPORT_TOPIC), queries)


def split_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with reports under several store keys, and the key that holds the newest one."""
    written = valid_reports(spark, data_dir, keep_copies=True).select(_row_key(), *BUSINESS_KEY, *WRITE_ORDER)
    current = latest_by(written, ["row_key"], [*BUSINESS_KEY, *WRITE_ORDER])
    return subjects.split_report_keys(write_and_read(spark, current, "current_keys"))


def migrate_legacy_cells(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The exported store in the form that the ingest writes: one JSON report per lower-case key.

    ``root`` receives the migrated ``cells`` and, with a reason each, the ``unusable`` versions."""
    prepare_session(spark)
    root = root or work_dir(spark, "migrated_store")
    store = read_store(spark, table(data_dir, "report_store"))
    checked = store.withColumn("issue", legacy.version_issue(F.col("row_key"), F.col("value")))
    write_table(checked.where("issue is not null"), f"{root}/unusable")
    write_table(legacy.migrate_legacy_cells(checked.where("issue is null")), f"{root}/cells")
    return spark.read.parquet(f"{root}/cells")


def topic_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each consumer group starts to read each topic, ready for the topic reader."""
    groups = node_parts(read_offset_nodes(spark, table(data_dir, "offset_nodes"))).select("group_id").distinct()
    marks = read_marks(spark, table(data_dir, "partition_marks"))
    return start_positions(load_offsets(spark, data_dir), groups, marks.select("topic", F.col("partition").alias("part_id")).distinct())


def deliver_announced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status events as a stream, and hand each tenant the reports announced to it.

    The events are sent to a folder first; the deliveries are written as a table."""
    from reportflow.streaming.views import announced, count_announcements, deliveries

    root = work_dir(spark, "deliveries")
    write_table(status_events(spark, data_dir), f"{root}/status")
    events = spark.readStream.schema("key string, value string").parquet(f"{root}/status")
    count_announcements(events, root, f"{root}/checkpoint")
    cells = report_cells(valid_reports(spark, data_dir, keep_copies=True), keep=["tenant_id"])
    return write_and_read(spark, deliveries(announced(spark, root), latest_by(cells, ["row_key"], ["report", "tenant_id"])), "deliveries")
