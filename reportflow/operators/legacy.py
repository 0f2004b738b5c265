"""Bringing old cells of the report store into the form that the ingest writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.functions.jsonx import json_type
from reportflow.operators.accounts import only_document
from reportflow.operators.cells import DEFAULT_FAMILY, REPORT_QUALIFIER

ANY_CASE_KEY = r"\A[0-9a-fA-F]{16}\z"
# name=value pairs separated by semicolons, the last one optional.
LEGACY_TEXT = r"\A[A-Za-z0-9_]+=[^;]*+(?:;[A-Za-z0-9_]+=[^;]*+)*+;?\z"


def legacy_as_json(text: Column) -> Column:
    """Legacy ``name=value;...`` text as a JSON object: values of digits only are numbers, others
    strings; a repeated name keeps its last value."""

    def member(pair: Column) -> Column:
        value = F.regexp_replace(pair, r"\A[^=]*=", "")
        quoted = F.regexp_replace(F.to_json(F.array(value)), r"\A\[|\]\z", "")
        number = F.regexp_replace(value, r"\A0+(?=[0-9])", "")
        return F.concat(F.lit('"'), F.substring_index(pair, "=", 1), F.lit('":'), F.when(value.rlike(r"\A[0-9]+\z"), number).otherwise(quoted))

    pairs = F.split(F.regexp_replace(text, r";\z", ""), ";")
    return F.to_json(F.parse_json(F.concat(F.lit("{"), F.array_join(F.transform(pairs, member), ","), F.lit("}"))))


def version_issue(row_key: Column, value: Column) -> Column:
    """Why a version can't be migrated: ``bad_row_key`` or ``not_a_report``; null if it can."""
    readable = value.rlike(LEGACY_TEXT) | (json_type(only_document(value)) == "object")
    return F.when(~F.coalesce(row_key.rlike(ANY_CASE_KEY), F.lit(False)), "bad_row_key").when(~F.coalesce(readable, F.lit(False)), "not_a_report")


def migrate_legacy_cells(versions: DataFrame) -> DataFrame:
    """One ``cf:report`` cell per lower-case row key: its newest version, as JSON.

    ``versions`` are the usable ones (``version_issue`` is null), of any family and qualifier. Of
    versions with the same time the first by family, qualifier and row key as spelled counts.
    """
    first = F.struct((-F.unix_micros("ts")).alias("age"), "family", "qualifier", "row_key")
    newest = versions.groupBy(F.lower("row_key").alias("key")).agg(F.min_by(F.struct("value", "ts"), first).alias("v"))
    value = F.col("v.value")
    report = F.when(value.rlike(LEGACY_TEXT), legacy_as_json(value)).otherwise(value)
    return newest.select(
        F.col("key").alias("row_key"), F.lit(DEFAULT_FAMILY).alias("family"), F.lit(REPORT_QUALIFIER).alias("qualifier"), report.alias("report"), F.col("v.ts").alias("ts")
    )
