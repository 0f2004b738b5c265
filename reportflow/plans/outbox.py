"""Sending status events so that none is lost and a rerun sends none twice.

A batch of events is first written down (``chosen``), then sent, then recorded (``sent``). A run
that finds a batch chosen but not recorded asks the sink whether it holds the batch, sends exactly
the same events if not, and records it. Only then are new events chosen.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.operators.cells import STATUS_COLUMNS
from reportflow.plans.snapshots import read_or_none, write_table
from reportflow.sources.records import POSITION


class Sink(Protocol):
    def send(self, events: DataFrame, batch: int) -> None: ...

    def holds(self, spark: SparkSession, batch: int) -> bool:
        """Whether the batch was sent as a whole. A sink that can't tell returns False: a batch that was
        interrupted is then sent again."""
        ...


class StatusFolder:
    """A folder of status events, one subfolder per batch, which appears as a whole."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def send(self, events: DataFrame, batch: int) -> None:
        write_table(events, f"{self.path}/batch={batch}")

    def holds(self, spark: SparkSession, batch: int) -> bool:
        return read_or_none(spark, f"{self.path}/batch={batch}") is not None


def lost_events(events: DataFrame, sent: DataFrame) -> DataFrame:
    """Events that were passed over: not in ``sent`` (positions), though a later one of their partition is."""
    reached = sent.groupBy("topic", "part_id").agg(F.max("msg_offset").alias("_reached"))
    passed = events.join(reached, ["topic", "part_id"]).where(F.col("msg_offset") < F.col("_reached")).drop("_reached")
    return passed.join(sent.select(*POSITION).distinct(), POSITION, "left_anti")


class Outbox:
    """Sends events to ``sink`` and keeps its records under ``root``. One run at a time.

    ``after_step(step)`` is called after each of ``chosen`` and ``send`` (used to check recovery).
    """

    def __init__(self, spark: SparkSession, root: str, sink: Sink, after_step: Callable[[str], None] = lambda step: None):
        self.spark, self.root, self.sink, self.after_step = spark, root.rstrip("/"), sink, after_step

    def _numbers(self, name: str) -> set[int]:
        table = read_or_none(self.spark, f"{self.root}/{name}")
        return set() if table is None else {r.batch for r in table.select("batch").distinct().collect()}

    def _finish(self, batch: int) -> DataFrame:
        events = self.spark.read.parquet(f"{self.root}/chosen/batch={batch}")
        if not self.sink.holds(self.spark, batch):
            self.sink.send(events, batch)
            self.after_step("send")
        write_table(events.select(*POSITION), f"{self.root}/sent/batch={batch}")
        return events

    def recover(self) -> None:
        """Finish the batches that an earlier run left open."""
        for batch in sorted(self._numbers("chosen") - self._numbers("sent")):
            self._finish(batch)

    def sent(self) -> DataFrame | None:
        """The positions of all events recorded as sent; None before the first."""
        table = read_or_none(self.spark, f"{self.root}/sent")
        return None if table is None else table.select(*POSITION)

    def send(self, events: DataFrame) -> DataFrame:
        """Send events, one per position, and return them. Call ``recover`` first, and leave out
        what ``sent`` holds."""
        batch = max(self._numbers("chosen"), default=-1) + 1
        path = f"{self.root}/chosen/batch={batch}"
        events = events.select(*STATUS_COLUMNS)
        write_table(events, path)
        if self.spark.read.schema(events.schema).parquet(path).isEmpty():
            return self.spark.createDataFrame([], events.schema)
        self.after_step("chosen")
        return self._finish(batch)
