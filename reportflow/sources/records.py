"""The captured message log: Kafka-shaped records, read from Parquet files or from Kafka itself."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions.text import decode_utf8
from reportflow.plans.snapshots import write_and_read

# Columns of a record as Spark's Kafka source delivers them.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
# A message position: one record of the log, wherever and however often it was captured.
POSITION = ["topic", "part_id", "msg_offset"]
MESSAGE_COLUMNS = ["topic", "part_id", "msg_offset", "ts", "msg_key", "msg_value"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of captured records with the record schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file (on any Hadoop file system), not a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of captured record files, oldest first.

    ``path`` is a folder of record files, or one file; a file is watched through its folder
    with a name filter, since the streaming file source only watches folders.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_starting_offsets(topic: str, offsets: dict[int, int | None]) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source; ``-2`` (earliest) where none is stored."""
    return json.dumps({topic: {str(p): (-2 if o is None else int(o)) for p, o in sorted(offsets.items())}})


def kafka_resume_offsets(offsets: DataFrame, group: str, topic: str) -> str:
    """``startingOffsets`` that resume ``group`` where it stopped; ``latest`` if it never ran.

    ``offsets`` are stored or committed positions (``group_id, topic, part_id, next_offset``).
    One row per partition of the topic comes to the driver, as the Kafka source needs them there.
    """
    own = offsets.where((F.col("group_id") == group) & (F.col("topic") == topic)).select("part_id", "next_offset")
    known = {r.part_id: r.next_offset for r in own.collect()}
    return kafka_starting_offsets(topic, known) if known else "latest"


def kafka_status_records(status: DataFrame) -> DataFrame:
    """Status events as Kafka records: key and value as UTF-8 bytes."""
    return status.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka sink: a record counts as sent once all replicas have it."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}


def publish_to_kafka(status: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send status events to a Kafka topic. Needs the Kafka connector on the classpath."""
    kafka_status_records(status).write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one topic from Kafka. Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[c.split(" ")[0] for c in RECORD_SCHEMA.split(", ")])


def stream_for_group(spark: SparkSession, bootstrap_servers: str, positions: DataFrame, group: str, topic: str) -> DataFrame:
    """Streaming read of a topic from where ``group`` stopped; ``positions`` as ``start_positions``
    gives them. Needs the Kafka connector on the classpath."""
    own = positions.where((F.col("group_id") == group) & (F.col("topic") == topic)).first()
    return stream_kafka(spark, bootstrap_servers, topic, own.positions if own else "latest")


def decode_messages(records: DataFrame) -> DataFrame:
    """Records to text messages, one per record, keeping position and time.

    Key and value bytes are read as UTF-8 with ill-formed bytes replaced; nothing is trimmed.
    """
    return records.select(
        F.col("topic"),
        F.col("partition").alias("part_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        decode_utf8(F.col("key")).alias("msg_key"),
        decode_utf8(F.col("value")).alias("msg_value"),
    )


def distinct_positions(df: DataFrame) -> DataFrame:
    """Keep each message position once, for any frame keyed by position.

    Copies of a position may differ in derived columns, so this keeps one row per position.
    """
    return df.dropDuplicates(POSITION)


def distinct_records(records: DataFrame) -> DataFrame:
    """Keep each captured record once; ``records`` must be read from files.

    Copies are told apart by their place in the files (as a 64-bit hash, which an aggregate can keep
    without sorting). The positions captured more than once are written first, with the place of one
    copy each: a narrow table, usually small. The planner then knows its size, and the records
    themselves are not shuffled to find copies.
    """
    key = ["topic", "partition", "offset"]
    placed = records.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    repeated = placed.groupBy(*key).agg(F.min("_place").alias("_kept"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    repeated = write_and_read(records.sparkSession, repeated, "repeated_positions")
    return placed.join(repeated, key, "left").where("_kept is null or _place = _kept").select(*records.columns)


def messages(spark: SparkSession, records_path: str, topic: str | None = None, keep_copies: bool = False) -> DataFrame:
    """Decoded messages of the log, each position once, optionally for one topic.

    ``keep_copies`` skips the removal of repeated copies. It is for readers whose result does
    not change when a whole row repeats (a latest-by-position pick), or who drop copies from a
    narrower result; they save a look at the positions.
    """
    records = read_records(spark, records_path)
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    if not keep_copies:
        return decode_messages(distinct_records(records))
    return decode_messages(records)
