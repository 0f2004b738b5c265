"""Binding messages to the report envelope, and splitting valid messages from rejects.

Envelope: ``{"id_card", "tenant_id", "type", "business_number", "content": {"ex_data": ...}}``.
Each message gets the first reject reason that applies, or none:

* ``empty``           – the value is null or only spaces, tabs, CR and LF;
* ``malformed``       – not exactly one JSON object, or ``content`` is neither an object nor null;
* ``missing_content`` – ``content`` is absent or null.

Valid messages (no reason) are the ones the ingest stores; ``content`` may be ``{}`` and
``ex_data`` may be absent or null. Every message is either valid or rejected, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.functions.jsonx import as_object, as_written, is_missing, member, parse_object, serialize_variant
from reportflow.functions.text import is_blank, strip_byte_order_mark

ENVELOPE_FIELDS = ["id_card", "type", "business_number", "tenant_id"]
REJECT_REASONS = ["empty", "malformed", "missing_content"]

PARSED_COLUMNS = ["topic", "part_id", "msg_offset", "ts", *ENVELOPE_FIELDS, "reject_reason"]
VALID_COLUMNS = ["topic", "part_id", "msg_offset", "ts", *ENVELOPE_FIELDS]
REJECT_COLUMNS = ["topic", "part_id", "msg_offset", "ts", "msg_value", "reject_reason"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the envelope fields, ``reject_reason`` and the payload ``ex_data`` (a variant).

    Input: messages with at least ``msg_value``; all input columns are kept. The JSON text is
    read once per message; field lookups then work on the parsed members. Envelope fields are
    text (strings unquoted, numbers as written), null when absent or for rows that are malformed.
    ``ex_data`` is null when absent; a JSON ``null`` payload is a variant null.
    """
    body = strip_byte_order_mark(F.col("msg_value"))
    # The generator is a barrier: filters on the outputs below cannot be pushed under it, so
    # the JSON text is read exactly once per message however the result is used. The members are made
    # in a step before it: the planner then knows how wide they are, and doesn't take the narrower
    # results for so small that it sends them to every executor. Only an outer generator leaves
    # that step alone; others add a filter that reads the text once more.
    made = messages.withColumn("_made", F.array(F.struct(parse_object(F.col("msg_value")).alias("_m"))))
    once = made.select(*messages.columns, F.inline_outer("_made"))
    staged = once.withColumn("_content", member(F.col("_m"), "content"))
    staged = staged.withColumn("_members", as_object(F.col("_content")))
    content_members = F.col("_members")
    reason = (
        F.when(is_blank(body), F.lit("empty"))
        .when(F.col("_m").isNull(), F.lit("malformed"))
        .when(~is_missing(F.col("_content")) & content_members.isNull(), F.lit("malformed"))
        .when(is_missing(F.col("_content")), F.lit("missing_content"))
    )
    staged = staged.withColumn("reject_reason", reason)
    bound = F.col("reject_reason").isNull() | (F.col("reject_reason") == "missing_content")
    # Looked up in a step of its own: each value is used several times below, and found only once.
    staged = staged.withColumns({f"_{f}": member(F.col("_m"), f) for f in ENVELOPE_FIELDS})
    fields = [F.when(bound, as_written(F.col("msg_value"), f, F.col(f"_{f}"))).alias(f) for f in ENVELOPE_FIELDS]
    ex_data = F.when(F.col("reject_reason").isNull(), member(content_members, "ex_data")).alias("ex_data")
    keep = [c for c in messages.columns if c not in ENVELOPE_FIELDS + ["reject_reason", "ex_data"]]
    return staged.select(*keep, *fields, "reject_reason", ex_data)


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Messages that carry an envelope with content: the ones the job stores."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Messages the job cannot store, with their reject reason, instead of logging them."""
    return parsed.where(F.col("reject_reason").isNotNull())


def with_report(parsed: DataFrame) -> DataFrame:
    """Add ``report``: the payload as JSON text, null members kept, ``null`` when absent."""
    return parsed.withColumn("report", serialize_variant(F.col("ex_data")))
