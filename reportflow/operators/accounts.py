"""The accounts inside reports: as a relational table, and added up per lender and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions.jsonx import as_array, as_text, get_member, json_type
from reportflow.functions.payload import typed_payload
from reportflow.functions.timecols import utc_day
from reportflow.operators.latest import write_order

ACCOUNT_FIELDS = ["acct_no", "org", "balance", "overdue_months", "status"]
# Days are counted from 2 ** 27 days before 1970, so that no timestamp lies before day 0, and are
# held by spans of 1, 2, 4, ... 2 ** 28 days.
FIRST_DAY = 1 << 27
LEVELS = 28


def only_document(text: Column) -> Column:
    """JSON text as a variant; null unless the text is one JSON value and nothing else.

    Spark's reader ignores what follows the first value, so the text is read as the first of two
    elements, the second a marker."""
    pair = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))))
    return F.when((F.size(pair) == 2) & (as_text(F.try_element_at(pair, F.lit(2))) == "end"), F.try_element_at(pair, F.lit(1)))


def _text_member(account: Column, name: str) -> Column:
    value = get_member(account, name)
    return F.when(json_type(value) == "string", as_text(value))


def accounts_of(doc: Column) -> Column:
    """The accounts of a report (a variant), as an array of ``pos`` and ``ACCOUNT_FIELDS``.

    ``pos`` counts all elements of ``accounts`` from 1; elements that are no objects are left out. A
    member of another JSON type than its column is null: text and numbers are never converted. A
    report without such an array gives null.
    """

    def account(element: Column, at: Column) -> Column:
        number = lambda name, kind: typed_payload(get_member(element, name), kind).alias(name)
        fields = F.struct(
            (at + 1).cast("int").alias("pos"),
            _text_member(element, "acct_no").alias("acct_no"),
            _text_member(element, "org").alias("org"),
            number("balance", T.DoubleType()),
            number("overdue_months", T.IntegerType()),
            _text_member(element, "status").alias("status"),
        )
        return F.when(json_type(element) == "object", fields)

    return F.filter(F.transform(as_array(get_member(doc, "accounts")), account), lambda a: a.isNotNull())


def report_accounts(reports: DataFrame) -> DataFrame:
    """One row per account of each report (``row_key`` and ``report``, as text)."""
    return reports.select("row_key", F.inline(accounts_of(only_document(F.col("report"))))).select("row_key", "pos", *ACCOUNT_FIELDS)


def accounts_by_day(reports: DataFrame) -> DataFrame:
    """Per row key and UTC day with a report, what the last report of that day says of its accounts.

    ``reports`` has ``row_key``, the write order and ``ex_data`` (a variant). Only lender, balance
    and arrears are shuffled, and at most one report per task, row key and day.
    """
    brief = F.transform(accounts_of(F.col("ex_data")), lambda a: F.struct(a["org"].alias("org"), a["balance"].alias("balance"), (a["overdue_months"] > 0).alias("overdue")))
    # In a struct, since max_by would be null for a last report without accounts either way.
    last = F.max_by(F.struct(brief.alias("accounts")), write_order())
    return reports.groupBy("row_key", utc_day(F.col("ts")).alias("day")).agg(last.alias("last")).select("row_key", "day", "last.accounts")


def _shift(x: Column, k: Column) -> Column:
    return F.call_function("shiftright", x, k)


def spans_between(first: Column, until: Column) -> Column:
    """The fewest aligned spans (``level``, ``span``) that cover the days from ``first`` to before
    ``until``: at most two per level. Span ``n`` of level ``k`` holds ``2 ** k`` days from ``n * 2 ** k``."""

    def at(k: Column) -> Column:
        low, high = -_shift(-first, k), _shift(until, k)
        span = lambda edge, n: F.struct(k.alias("level"), F.when((low < high) & (edge % 2 == 1), n).alias("span"))
        return F.array(span(low, low), span(high, high - 1))

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)), lambda s: s["span"].isNotNull())


def lender_exposure_daily(by_day: DataFrame) -> DataFrame:
    """Accounts, balance and overdue accounts per lender at the end of every day with a report.

    ``by_day`` is the result of ``accounts_by_day``. A report counts from its day until the next one
    of its row key. It is not repeated for each of those days: its sums go to a few aligned spans of
    days, and each day adds up the spans that hold it. Nothing is subtracted, so sums don't drift.
    """
    number = lambda day: F.unix_date(day).cast("bigint") + FIRST_DAY
    following = F.lead("day").over(Window.partitionBy("row_key").orderBy("day"))
    valid = by_day.select(number(F.col("day")).alias("first"), F.coalesce(number(following), F.lit(1 << LEVELS).cast("bigint")).alias("until"), "accounts")
    sums = [F.sum(c).alias(c) for c in ("n_accounts", "total_balance", "n_overdue")]
    rows = valid.select("first", "until", F.inline("accounts")).groupBy("org", "first", "until").agg(
        F.count("*").alias("n_accounts"), F.sum("balance").alias("total_balance"), F.count_if("overdue").alias("n_overdue")
    )
    spans = rows.select("org", "n_accounts", "total_balance", "n_overdue", F.inline(spans_between(F.col("first"), F.col("until"))))
    spans = spans.groupBy("level", "span", "org").agg(*sums)
    holds = F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: F.struct(k.alias("level"), _shift(number(F.col("day")), k).alias("span")))
    days = by_day.select("day").distinct().select("day", F.inline(holds))
    found = days.join(spans, ["level", "span"]).groupBy("day", "org").agg(*sums)
    return found.select("day", "org", "n_accounts", F.coalesce("total_balance", F.lit(0.0)).alias("total_balance"), "n_overdue")
