"""The report store in buckets of row keys, of which an upsert rewrites only those it touches.

Every bucket is a folder of Parquet files that is never changed once written. A version of the store
is a manifest that names one folder per bucket; writing the next manifest switches all readers at
once. An upsert that stops before that leaves the old version as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.operators.cells import CELL_COLUMNS
from reportflow.operators.latest import CELL_KEY, latest_by
from reportflow.plans.snapshots import write_and_read

CELLS = "row_key string, family string, qualifier string, report string, ts timestamp, topic string, part_id int, msg_offset bigint"


class Manifests:
    """Numbered JSON files in one folder, each complete as soon as it has its name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.store = self.path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def newest(self) -> tuple[int, dict]:
        """The number and content of the newest manifest; -1 and nothing before the first."""
        if not self.store.exists(self.path(self.folder)):
            return -1, {}
        names = [status.getPath().getName() for status in self.store.listStatus(self.path(self.folder))]
        number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=-1)
        if number < 0:
            return -1, {}
        text = self.spark.read.text(f"{self.folder}/{number:012d}.json", wholetext=True).first().value
        return number, json.loads(text)

    def add(self, number: int, content: dict) -> None:
        """Write a manifest. Fails if another writer took the number in the meantime."""
        temporary, final = self.path(f"{self.folder}/_{uuid.uuid4().hex}"), self.path(f"{self.folder}/{number:012d}.json")
        stream = self.store.create(temporary, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if self.store.exists(final) or not self.store.rename(temporary, final):
            raise RuntimeError(f"version {number} of {self.folder} was written by someone else")


class BucketedStore:
    """A report store under ``root``. ``buckets`` is fixed when its first version is written.

    Choose it so that a bucket of the full store suits one task. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark, self.root = spark, root.rstrip("/")
        self.manifests = Manifests(spark, f"{self.root}/manifests")
        self.buckets = self.manifests.newest()[1].get("buckets", buckets)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("row_key"), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[int, str]:
        """The folder of each bucket that has cells, in the newest version."""
        return {int(b): folder for b, folder in self.manifests.newest()[1].get("folders", {}).items()}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All cells, or those of some buckets."""
        folders = [f"{self.root}/{folder}" for b, folder in self.folders().items() if buckets is None or b in buckets]
        return self.spark.read.schema(CELLS).parquet(*folders) if folders else self.spark.createDataFrame([], CELLS)

    def upsert(self, cells: DataFrame) -> list[int]:
        """Write cells into the store and return the buckets that were rewritten.

        A cell written by a message replaces one without a position, and one of an earlier message
        by ``(ts, part_id, msg_offset)``; so cells that come again change nothing. Cells without a
        position (an exported store) replace only older ones of their kind.
        """
        values = [c for c in CELL_COLUMNS if c not in CELL_KEY]
        by_message = F.col("msg_offset").isNotNull().alias("by_message")
        order = F.struct(by_message, "ts", "part_id", "msg_offset")
        newest = lambda rows, *keys: rows.groupBy(*keys, *CELL_KEY).agg(F.max_by(F.struct(*values), order).alias("cell")).select(*keys, *CELL_KEY, "cell.*")
        new = write_and_read(self.spark, newest(cells.select(*CELL_COLUMNS)).withColumn("bucket", self.bucket()), "upserted_cells")
        touched = sorted(r.bucket for r in new.select("bucket").distinct().collect())
        if not touched:
            return []
        number, manifest = self.manifests.newest()
        # Both sides are brought together by bucket once; merging and writing need no other shuffle.
        old = self.read(touched).withColumn("bucket", self.bucket())
        merged = newest(new.unionByName(old).repartition("bucket"), "bucket")
        version = f"data/{number + 1:012d}-{uuid.uuid4().hex[:8]}"
        merged.write.partitionBy("bucket").parquet(f"{self.root}/{version}")
        folders = manifest.get("folders", {}) | {str(b): f"{version}/bucket={b}" for b in touched}
        self.manifests.add(number + 1, {"buckets": self.buckets, "folders": folders})
        return touched
