"""Stored consumer positions: reading them from a node dump and seeking the log to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


NODE_SCHEMA = "zk_path string, data string, version int, mtime timestamp"
OFFSET_COLUMNS = ["group_id", "topic", "part_id", "next_offset"]
# /kafka/consumers/<group>/offsets/<topic>/<partition>
NODE_PATH = r"^/kafka/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$"
PLAIN_DECIMAL = r"^[0-9]+$"


def read_offset_nodes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NODE_SCHEMA).parquet(path)


def parse_offset_text(data: F.Column) -> F.Column:
    """Stored position text to a non-negative offset; null when not a plain decimal integer."""
    trimmed = F.regexp_replace(data, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("bigint"))


def node_parts(nodes: DataFrame) -> DataFrame:
    """Add group_id, topic and part_id taken from each node's path."""
    return nodes.select(
        "*",
        F.regexp_extract("zk_path", NODE_PATH, 1).alias("group_id"),
        F.regexp_extract("zk_path", NODE_PATH, 2).alias("topic"),
        F.regexp_extract("zk_path", NODE_PATH, 3).try_cast("int").alias("part_id"),
    ).where(F.col("zk_path").rlike(NODE_PATH))


def load_offsets(nodes: DataFrame, group_id: str | None = None, topic: str | None = None) -> DataFrame:
    """Current stored position per group, topic and partition: the node's highest version.

    ``next_offset`` is null and ``valid`` false when the data is not a plain decimal integer.
    A group or path absent from the dump has no row, which means a cold start.
    """
    parts = node_parts(nodes)
    if group_id is not None:
        parts = parts.where(F.col("group_id") == group_id)
    if topic is not None:
        parts = parts.where(F.col("topic") == topic)
    latest = parts.groupBy("zk_path", "group_id", "topic", "part_id").agg(
        F.max_by(F.struct("data", "version", "mtime"), F.col("version")).alias("n")
    )
    next_offset = parse_offset_text(F.col("n.data"))
    return latest.select(
        "group_id",
        "topic",
        "part_id",
        next_offset.alias("next_offset"),
        next_offset.isNotNull().alias("valid"),
        F.col("n.version").alias("version"),
        F.col("n.mtime").alias("mtime"),
    )


def resume_from_offsets(messages: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` at or after each partition's stored position.

    ``offsets`` has ``topic, part_id, next_offset`` with at most one row per partition; a
    partition without a row, or with a null offset, is read from its start.
    The planner broadcasts the offsets where its size statistics show them to be small.
    """
    seek = offsets.where(F.col("topic") == topic).select("part_id", F.col("next_offset").alias("_from"))
    rows = messages.where(F.col("topic") == topic).join(seek, "part_id", "left")
    kept = rows.where(F.col("_from").isNull() | (F.col("msg_offset") >= F.col("_from")))
    return kept.drop("_from").select(*messages.columns)


def start_positions(offsets: DataFrame, groups: DataFrame, partitions: DataFrame) -> DataFrame:
    """Where each group starts to read each topic, as the ``startingOffsets`` of Spark's Kafka source.

    ``offsets`` are the stored positions, ``groups`` the consumer groups (``group_id``), ``partitions``
    the partitions that exist (``topic, part_id``, each once). Every group is paired with every topic:
    ``latest`` where it stored nothing for the topic, else its next offset per partition, or -2 (the
    earliest message kept) where that is missing or unreadable. Stored offsets outside the retained
    log are passed on as they are, so that lost messages surface.
    """
    known = offsets.select("group_id", "topic", "part_id", "next_offset")
    started = known.groupBy("group_id", "topic").agg(F.lit(True).alias("started"))
    start = F.struct("part_id", F.coalesce("next_offset", F.lit(-2)).alias("start"))
    # Pairs of groups and partitions are what the result lists.
    listed = partitions.crossJoin(groups).join(known, ["group_id", "topic", "part_id"], "left").groupBy("group_id", "topic").agg(F.sort_array(F.collect_list(start)).alias("starts"))
    by_partition = F.map_from_entries(F.transform("starts", lambda s: F.struct(s["part_id"].cast("string"), s["start"])))
    positions = F.when(F.col("started"), F.to_json(F.create_map("topic", by_partition))).otherwise("latest")
    return listed.join(started, ["group_id", "topic"], "left").select("group_id", "topic", positions.alias("positions"))
