"""Profiles of the intake: volumes, rejects, hot keys, payload shapes and sketches.

All of these are grouped aggregates. Spark aggregates partially on each map task before the
shuffle, so a hot key or a dominant subject costs one row per task, not one row per message.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportflow.functions.jsonx import as_array, as_object, as_text, get_member, json_type
from reportflow.functions.keys import composite_key
from reportflow.functions.timecols import utc_day, utc_minute
from reportflow.operators.envelope import REJECT_REASONS
from reportflow.session import checkpoint_root

PART = ["topic", "part_id"]


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Per topic and UTC day: all messages, valid ones and each reject reason."""
    reason = F.col("reject_reason")
    counts = [F.count(F.lit(1)).alias("n_messages"), F.count_if(reason.isNull()).alias("n_valid")]
    counts += [F.count_if(reason == r).alias(f"n_{r}") for r in REJECT_REASONS]
    return parsed.groupBy("topic", utc_day(F.col("ts")).alias("day")).agg(*counts)


def messages_per_minute(pos: DataFrame) -> DataFrame:
    """Intake per topic partition and UTC minute: messages and value bytes as captured.

    Input: distinct positions with ``ts`` and ``n_value_bytes`` (null counts as 0).
    """
    return pos.groupBy(*PART, utc_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("n_value_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def key_activity_top_k(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` business keys written most often; ties by key in code-point order.

    The ordering and limit plan as a per-partition top-k followed by a merge of ``k`` rows
    per partition, so no task sees more than its own share.
    """
    counts = valid.groupBy(composite_key("id_card", "type", "business_number").alias("composite_key")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    top = counts.orderBy(F.col("n_messages").desc(), F.col("composite_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("composite_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "composite_key", "n_messages")


def tenant_type_daily(valid: DataFrame) -> DataFrame:
    """Stored messages and distinct subjects per tenant, report type and UTC day."""
    return valid.groupBy("tenant_id", "type", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("id_card").alias("n_subjects")
    )


def approx_distinct_subjects(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subjects per tenant and UTC day, from HyperLogLog++ sketches."""
    return valid.groupBy("tenant_id", utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("id_card", rsd).cast("bigint").alias("n_subjects_est")
    )


def heavy_keys(valid: DataFrame, share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Business keys taking at least ``share`` of all writes, with their estimated counts.

    One pass: each task keeps a frequent-items sketch of bounded size, and the sketches are
    merged beside the row count. An estimate is off by far less than half the distance between
    the two shares, so with the cut at their midpoint every key at ``share`` or more is reported
    and none below ``floor_share``.
    """
    tracked = math.ceil(50 / floor_share)  # the error is below 4 / tracked of all rows
    keyed = valid.select(composite_key("id_card", "type", "business_number").alias("composite_key"))
    sketch = F.expr(f"approx_top_k(composite_key, {math.ceil(1 / floor_share)}, {tracked})")
    top = keyed.agg(sketch.alias("_top"), F.count(F.lit(1)).alias("_n")).select("_n", F.inline("_top").alias("composite_key", "n_est"))
    return top.where(F.col("n_est") >= F.col("_n") * ((share + floor_share) / 2.0)).select("composite_key", "n_est")


def report_size_quantiles(sized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail of ``size`` per report type; rank error about 1/accuracy."""
    size = F.col("size")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    out = sized.groupBy("type").agg(F.count(F.lit(1)).alias("n_messages"), q.alias("_q"), F.max(size).alias("max_size"))
    return out.select(
        "type",
        "n_messages",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max_size").cast("bigint").alias("max_size"),
    )


def ingest_day_audit(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Reconcile each UTC day: records, distinct messages, stored, rejected, status, row keys."""
    rec = records.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n_records"))
    valid = F.col("reject_reason").isNull()
    key = F.substring(F.md5(composite_key("id_card", "type", "business_number")), 9, 16)
    msgs = parsed.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
        F.count_distinct(F.when(valid, key)).alias("n_row_keys"),
    )
    joined = rec.join(msgs, "day", "left")
    return joined.select(
        "day",
        "n_records",
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"),
        F.coalesce("n_valid", F.lit(0)).alias("n_status"),
        F.coalesce("n_row_keys", F.lit(0)).alias("n_row_keys"),
    )


def member_types(payload: Column) -> Column:
    """Name and JSON type of each top-level member of a payload; null unless it is an object."""
    members = F.map_entries(as_object(payload))
    return F.transform(members, lambda m: F.struct(m["key"].alias("member"), json_type(m["value"]).alias("json_type")))


def payload_key_profile(objects: DataFrame) -> DataFrame:
    """How many object payloads carry each top-level member, by JSON type.

    Input: ``members`` per object, as ``member_types`` gives them. Each object also counts once
    under no name, so the total comes from the same pass as the counts.
    """
    itself = F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("json_type")))
    counts = objects.select(F.inline(F.concat(itself, "members"))).groupBy("member", "json_type").agg(F.count(F.lit(1)).alias("n_messages"))
    checkpoint_root(objects.sparkSession)
    counts = counts.checkpoint()
    total = counts.where(F.col("member").isNull()).first()
    share = F.col("n_messages") / F.lit(total.n_messages if total else 0)
    return counts.where(F.col("member").isNotNull()).select("member", "json_type", "n_messages", share.alias("share"))


def array_size_distribution(valid_sizes: DataFrame) -> DataFrame:
    """How many messages carry each account count (text; empty when not an array)."""
    return valid_sizes.groupBy("n_accounts").agg(F.count(F.lit(1)).alias("n_messages"))


def content_duplicates(digested: DataFrame) -> DataFrame:
    """Identical payloads at two or more positions, with the least such position."""
    first = F.min(F.struct("topic", "part_id", "msg_offset"))
    out = digested.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_positions"), first.alias("_p")
    )
    return out.where(F.col("n_positions") >= 2).select(
        "digest", "n_positions", F.col("_p.topic").alias("topic"), F.col("_p.part_id").alias("part_id"), F.col("_p.msg_offset").alias("msg_offset")
    )


def partition_skew(msgs: DataFrame) -> DataFrame:
    """Per topic partition: message share of the topic and its most frequent record key.

    One chain over the messages: counts per partition and key (a hash aggregate with a
    map-side step, so a dominating key costs one row per task), then one row per partition
    with its total and its top non-empty key, then the topic total as a window over those
    rows, one per partition.
    """
    key = F.col("msg_key")
    key_counts = msgs.groupBy(*PART, "msg_key").agg(F.count(F.lit(1)).alias("_kn"))
    # Greatest count first, then the least key: the minimum of (-count, key) over named keys.
    named = key.isNotNull() & (key != "")
    per_part = key_counts.groupBy(*PART).agg(
        F.sum("_kn").alias("n_messages"),
        F.min(F.when(named, F.struct((-F.col("_kn")).alias("neg"), key.alias("k")))).alias("_t"),
    )
    topic_n = F.sum("n_messages").over(Window.partitionBy("topic"))
    top_n = -F.col("_t.neg")
    return per_part.select(
        *PART,
        "n_messages",
        (F.col("n_messages") / topic_n).alias("topic_share"),
        F.col("_t.k").alias("top_key"),
        F.coalesce(top_n / F.col("n_messages"), F.lit(0.0)).alias("top_key_share"),
    )


def query_reason(payload: Column) -> Column:
    """Why a credit report was queried, as text."""
    return as_text(get_member(payload, "reason"))


def query_notices_daily(notices: DataFrame) -> DataFrame:
    """Credit-query notices per UTC day and ``reason``, with distinct subjects queried."""
    return notices.groupBy(utc_day(F.col("ts")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n_notices"), F.count_distinct("id_card").alias("n_subjects")
    )


def status_key_fanout(status_with_fields: DataFrame) -> DataFrame:
    """Per status key: events, and distinct business numbers and tenants sharing it."""
    return status_with_fields.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("business_number").alias("n_business_numbers"),
        F.count_distinct("tenant_id").alias("n_tenants"),
    )


def tenant_overwrites(cells_with_tenant: DataFrame) -> DataFrame:
    """Row keys written by two or more tenants, with the tenant of the last write."""
    order = F.struct("ts", "part_id", "msg_offset")
    out = cells_with_tenant.groupBy("row_key").agg(
        F.array_sort(F.collect_set("tenant_id")).alias("tenants"),
        F.count(F.lit(1)).alias("n_messages"),
        F.max_by(F.struct("tenant_id"), order).alias("_last"),
    )
    return out.where(F.size("tenants") >= 2).select("row_key", "tenants", "n_messages", F.col("_last.tenant_id").alias("last_tenant"))


def row_key_collisions(cells_with_keys: DataFrame) -> DataFrame:
    """Row keys reached by two or more distinct business keys (null differs from ``null``)."""
    triple = F.to_json(F.array("id_card", "type", "business_number"))
    distinct = cells_with_keys.select("row_key", triple.alias("bk")).distinct()
    out = distinct.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("bk")).alias("business_keys"))
    return out.where(F.col("n_keys") >= 2)


def latest_status_per_key(status: DataFrame) -> DataFrame:
    """The compacted status topic: the last event per key, with the number of events."""
    order = F.struct("ts", "part_id", "msg_offset")
    out = status.groupBy("key").agg(
        F.max_by(F.struct("value", "topic", "part_id", "msg_offset"), order).alias("_w"), F.count(F.lit(1)).alias("n_events")
    )
    return out.select("key", "_w.value", "_w.topic", "_w.part_id", "_w.msg_offset", "n_events")


def _number(value: Column, dtype: str) -> Column:
    """A JSON number member as ``dtype``; null for any other JSON type."""
    kind = F.schema_of_variant(value)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return F.when(value.isNotNull() & numeric, F.try_variant_get(value, "$", dtype))


def report_summary_columns(doc: Column) -> dict[str, Column]:
    """Score, grade, account count, total balance and worst overdue months of a report."""
    accounts = as_array(get_member(doc, "accounts"))
    balances = F.transform(accounts, lambda a: _number(get_member(a, "balance"), "double"))
    overdue = F.transform(accounts, lambda a: _number(get_member(a, "overdue_months"), "int"))
    return {
        "score": _number(get_member(doc, "score"), "int"),
        "grade": as_text(get_member(doc, "grade")),
        "n_accounts": F.coalesce(F.size(accounts), F.lit(0)).cast("int"),
        "total_balance": F.coalesce(
            F.aggregate(balances, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))), F.lit(0.0)
        ),
        "max_overdue_months": F.array_max(F.filter(overdue, lambda x: x.isNotNull())),
    }
