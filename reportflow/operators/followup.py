"""What to do about messages after the fact: explain decisions, ask for reports again, watch grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.functions.jsonx import as_text, get_member, json_type
from reportflow.operators.asof import asof_join, with_previous
from reportflow.operators.latest import WRITE_ORDER, write_order

POSITION = ["topic", "part_id", "msg_offset"]


def reports_at_notices(notices: DataFrame, reports: DataFrame) -> DataFrame:
    """For each query notice the report on its subject that was the latest at that moment.

    ``notices`` has position, ``ts`` and ``id_card``; ``reports`` also ``row_key`` and ``report``, for
    one topic. Only positions and times are put in order; a report's text is fetched once it is
    known to be shown. Copies of a report change nothing.
    """
    shown = asof_join(notices, reports.select("id_card", *WRITE_ORDER), "id_card", WRITE_ORDER, "shown")
    keyed = shown.withColumns({"report_part_id": F.col("shown.part_id"), "report_offset": F.col("shown.msg_offset"), "report_ts": F.col("shown.ts")})
    # Grouping by position removes copies with the same shuffle that the join needs.
    texts = reports.groupBy(F.col("part_id").alias("report_part_id"), F.col("msg_offset").alias("report_offset")).agg(
        F.first("row_key").alias("row_key"), F.first("report").alias("report")
    )
    joined = keyed.join(texts, ["report_part_id", "report_offset"], "left")
    return joined.select(*POSITION, "ts", "id_card", "report_part_id", "report_offset", "report_ts", "row_key", "report")


def resend_requests(messages: DataFrame) -> DataFrame:
    """Subjects whose newest message was rejected, with how many were since the last valid one.

    ``messages`` has position, ``ts``, ``msg_key`` (the subject) and ``reject_reason``, each position
    once. The newest message and the newest valid one come from one aggregate, partial on each map
    task; only rejected messages are then compared with it, so no task sorts a subject's messages.
    """
    known = messages.where(F.col("msg_key").isNotNull() & (F.col("msg_key") != ""))
    valid = F.when(F.col("reject_reason").isNull(), write_order())
    newest = known.groupBy("msg_key").agg(F.max(F.struct(*WRITE_ORDER, "topic", "reject_reason")).alias("last"), F.max(valid).alias("valid"))
    newest = newest.where(F.col("last.reject_reason").isNotNull())
    rejected = known.where(F.col("reject_reason").isNotNull()).select("msg_key", write_order().alias("at"))
    since = rejected.join(newest, "msg_key").where(F.col("valid").isNull() | (F.col("at") > F.col("valid")))
    counted = since.groupBy("msg_key", "last", "valid").agg(F.count("*").alias("n_rejected"))
    last = [F.col("last").getField(c).alias(c) for c in (*POSITION, "ts", "reject_reason")]
    return counted.select("msg_key", *last, F.col("valid.ts").alias("last_valid_ts"), "n_rejected")


def grade(ex_data: F.Column) -> F.Column:
    """A report's grade where it is a string, else null."""
    value = get_member(ex_data, "grade")
    return F.when(json_type(value) == "string", as_text(value))


def grade_migration(messages: DataFrame) -> DataFrame:
    """How grades move from one report of a row key to the next, per type of the later report.

    ``messages`` has ``row_key``, the write order, ``type`` and ``grade``, each position once.
    """
    moves = with_previous(messages, "row_key", WRITE_ORDER, ["grade"]).where("previous is not null")
    counted = moves.groupBy("type", F.col("previous.grade").alias("from_grade"), F.col("grade").alias("to_grade")).agg(F.count("*").alias("n_moves"))
    share = F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("type", "from_grade"))
    return counted.withColumn("share", share)
