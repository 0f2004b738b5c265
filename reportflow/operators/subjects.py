"""Views on the people and businesses that reports are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.operators.cells import BUSINESS_KEY
from reportflow.operators.latest import WRITE_ORDER, latest_by, write_order

SUMMARY = ["n_accounts", "total_balance", "max_overdue_months", "score"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def subject_credit_profile(reports: DataFrame, queries: DataFrame) -> DataFrame:
    """Debt, arrears, score and credit queries per subject (``id_card``, compared exactly).

    ``reports`` has ``row_key``, the write order, ``id_card`` and ``SUMMARY``; copies change nothing.
    ``queries`` has ``id_card`` and ``ts``, each notice once. Subjects with only one of both have a
    row too, also those whose every report was replaced by another subject's under the same row key.
    """
    current = latest_by(reports, ["row_key"], ["id_card", *SUMMARY])
    kind = lambda name: F.lit(name).alias("kind")
    rows = (
        current.select(kind("report"), "id_card", *SUMMARY)
        .unionByName(queries.select(kind("query"), "id_card", "ts"), allowMissingColumns=True)
        .unionByName(reports.select(kind("known"), "id_card").distinct(), allowMissingColumns=True)
    )
    return rows.where("id_card is not null").groupBy("id_card").agg(
        F.count_if(F.col("kind") == "report").alias("n_reports"),
        F.coalesce(F.sum("n_accounts"), F.lit(0)).cast("bigint").alias("n_accounts"),
        F.coalesce(F.sum("total_balance"), F.lit(0.0)).alias("total_balance"),
        F.max("max_overdue_months").alias("max_overdue_months"),
        F.min("score").alias("min_score"),
        F.count_if(F.col("kind") == "query").alias("n_queries"),
        F.max("ts").alias("last_query_ts"),
    )


def folded(text: Column) -> Column:
    """Text without surrounding JSON white space, A to Z in lower case; nothing else changes."""
    return F.translate(F.regexp_replace(text, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""), UPPER, LOWER)


def split_report_keys(current: DataFrame) -> DataFrame:
    """Businesses whose reports lie under several row keys, as their fields are spelled differently.

    ``current`` has one row per ``row_key`` with its business key and write order.
    """
    whole = current.dropna(subset=BUSINESS_KEY)
    business = [folded(F.col(c)).alias(f"_{c}") for c in BUSINESS_KEY]
    same = [f"_{c}" for c in BUSINESS_KEY]
    keyed = whole.select("row_key", *BUSINESS_KEY, *WRITE_ORDER, *business)
    split = keyed.groupBy(*same).agg(F.count("*").alias("n_keys"), F.max_by("row_key", write_order()).alias("newest_row_key")).where("n_keys > 1")
    return keyed.join(split, same).select("row_key", *BUSINESS_KEY, "n_keys", "newest_row_key")
