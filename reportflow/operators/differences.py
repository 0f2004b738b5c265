"""What a new report changed against the one it replaced, down to single fields and accounts."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.operators.asof import with_previous
from reportflow.operators.latest import WRITE_ORDER

POSITION = ["topic", "part_id", "msg_offset"]
ABSENT = object()
CHANGES = "row_key string, topic string, part_id int, msg_offset bigint, path string, old_value string, new_value string"
CHANGES_SCHEMA = pa.schema(
    [("row_key", pa.string()), ("topic", pa.string()), ("part_id", pa.int32()), ("msg_offset", pa.int64())]
    + [("path", pa.string()), ("old_value", pa.string()), ("new_value", pa.string())]
)


class _Number(float):
    """A JSON number that is written as it was read."""

    def __new__(cls, text: str) -> _Number:
        number = super().__new__(cls, text)
        number.text = text
        return number

    def __repr__(self) -> str:
        return self.text


def _read(text: str) -> Any:
    return json.loads(text, parse_float=_Number, parse_int=_Number)


def _equal(a: Any, b: Any) -> bool:
    """Whether two JSON values are worth the same; a number never equals true or false."""
    if isinstance(a, _Number) and isinstance(b, _Number):
        return Decimal(a.text) == Decimal(b.text)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_equal, a, b))
    return type(a) is type(b) and a == b


def _by_number(accounts: Any) -> dict[str, Any] | None:
    """Accounts by their number, if each has one of its own."""
    if not isinstance(accounts, list) or not all(isinstance(x, dict) and isinstance(x.get("acct_no"), str) for x in accounts):
        return None
    found = {x["acct_no"]: x for x in accounts}
    return found if len(found) == len(accounts) else None


def differences(old: Any, new: Any, path: str = "") -> Iterator[tuple[str, Any, Any]]:
    """The (path, old value, new value) of everything that differs between two JSON values.

    Objects are compared member by member. The accounts of two reports are matched by their
    numbers where these tell them apart. Other arrays differ as a whole.
    """
    if isinstance(old, dict) and isinstance(new, dict):
        for name in {**old, **new}:
            below = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            before, after = old.get(name, ABSENT), new.get(name, ABSENT)
            accounts = (_by_number(before), _by_number(after)) if below == "/accounts" else (None, None)
            yield from differences(before, after, below) if None in accounts else differences(*accounts, below)
    elif old is ABSENT or new is ABSENT or not _equal(old, new):
        yield path, old, new


def _written(value: Any) -> str | None:
    if value is ABSENT:
        return None
    if isinstance(value, _Number):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_written(v)}" for k, v in value.items()) + "}"
    return "[" + ",".join(map(_written, value)) + "]" if isinstance(value, list) else json.dumps(value, ensure_ascii=False)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            position = {c: row[c] for c in ("row_key", *POSITION)}
            found = differences(_read(row["old"]), _read(row["report"]))
            rows += [position | {"path": path, "old_value": _written(old), "new_value": _written(new)} for path, old, new in found]
        yield pa.RecordBatch.from_pylist(rows, CHANGES_SCHEMA)


def report_differences(cells: DataFrame) -> DataFrame:
    """One row per difference between each report and the one written before it to its row key.

    ``cells`` has ``row_key``, the write order, ``topic`` and ``report``, each position once. Applying a
    message's rows to the earlier report gives the later one, apart from the order of accounts.
    """
    written = with_previous(cells, "row_key", WRITE_ORDER, ["report"]).where("previous is not null")
    changed = written.withColumn("old", F.col("previous.report")).where("old != report")
    return changed.select("row_key", *POSITION, "old", "report").mapInArrow(_compared, CHANGES)
