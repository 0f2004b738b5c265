"""Mix sources to target weights by Pareto order sampling.

Each source gets a target, in words. A target above the source's size is first met with whole
copies of every document; what is left is sampled without replacement. For that, each document
has its own inclusion probability. Documents are ranked by their random odds divided by their
inclusion odds, and the first ones are taken until the fixed size is reached. Unlike drawing
each document by itself, this meets the target whatever the draw.

Everything here is built from DataFrame functions. A source's documents are never brought
together: the ranking runs on a histogram, and only the one bin in which the target falls is
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reportflow.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_COPIES = 2
# Bins of the rank histogram per source.
BINS = 65_536
# Inclusion probabilities lean towards longer documents; a document of this size is in between.
MIDDLE_SIZE = 500


def targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, total_percent: int = TOTAL_PERCENT, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a frame with one row per source: ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. Together they share
    ``total_percent`` of all sizes by weight. No target exceeds ``max_copies`` times its source;
    what would lie above is shared out again. In order of size by weight, the sources that
    reach their limit come first, so one running sum tells where the rest begin.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("_most", max_copies * F.col("source_size"))
    every = W.partitionBy()
    before = W.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * total_percent / 100 - F.coalesce(F.sum("_most").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    level = weighted.withColumn("_level", left / weight_left)
    # The first source whose share stays within its limit sets the level for all after it.
    open_level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.struct(F.col("_most") / F.col("_weight"), "_level"))).over(every)["_level"]
    target = F.least(F.col("_most").cast("double"), F.coalesce(open_level * F.col("_weight"), F.col("_most").cast("double")))
    return level.withColumn("target", target).drop("_weight", "_most", "_level")


def _rank(share: Column) -> Column:
    """Random odds over inclusion odds, brought back to the range 0 to 1."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - share) / share
    return odds / (1 + odds)


def _with_rank(docs: DataFrame) -> DataFrame:
    """Add each document's rank from its own draw and the plan of its source.

    The inclusion probability is the source's sampling share, raised for long documents and
    lowered for short ones so that the expected words of the source stay the same.
    """
    room = F.least("share", 1 - F.col("share"))
    own = F.col("share") + room * (F.col("lean") / 1000 - F.col("mean_lean")) * 0.9
    return docs.withColumn("rank", F.when(F.col("share") > 0, _rank(own)))


def mix_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, **share: object) -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document.

    Returns two frames. The first has one row per input row: the key, ``size`` (its words),
    ``source_size``, ``target`` and ``copies``. The second is the plan per source, with which
    ``expand`` repeats the documents themselves. The draw depends on ``seed``, the key and the
    text alone, so reruns agree. Rows that agree in both are taken together or not at all. A null
    text has size 0; a null source is a source of its own.
    """
    own = stored(_drawn(docs, key, text, source, seed), "mix-sizes")
    sources = own.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("lean")).alias("_lean"))
    planned = targets(sources, **share)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    planned = planned.select(
        F.col("source").alias("_source"), "source_size", "target", whole.alias("whole"),
        F.greatest(ratio - whole, F.lit(0.0)).alias("share"),
        (F.col("target") - whole * F.col("source_size")).alias("words_left"),
        F.when(F.col("source_size") > 0, F.col("_lean") / F.col("source_size") / 1000).otherwise(0.0).alias("mean_lean"),
    )
    planned = stored(planned, "mix-plan")
    ranked = _with_rank(_join_plan(own, planned)).where(F.col("rank").isNotNull()).withColumn("bin", F.floor(F.col("rank") * BINS))
    # The bin in which the running words of the ranked documents pass what is left to take.
    running = F.sum("words").over(W.partitionBy("source").orderBy("bin"))
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("words_left").alias("words_left"))
    last = bins.withColumn("_before", running - F.col("words")).where((F.col("_before") <= F.col("words_left")) & (F.col("_before") + F.col("words") > F.col("words_left")))
    last = last.select(F.col("source").alias("_s"), F.col("bin").alias("_b"), F.col("_before"))
    in_bin = ranked.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_b")))
    upto = F.col("_before") + F.sum("size").over(W.partitionBy("source").orderBy("rank"))
    near = in_bin.withColumn("_upto", upto).where(F.col("_upto") - F.col("size") / 2 <= F.col("words_left"))
    limits = last.select("_s", (F.col("_b") / BINS).alias("_edge")).join(
        near.groupBy(F.col("source").alias("_t")).agg(F.max("rank").alias("_last")), F.col("_s").eqNullSafe(F.col("_t")), "left"
    ).select("_s", F.coalesce("_last", F.col("_edge") - 1e-12).alias("last_rank"))
    plan = stored(planned.join(limits, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "words_left"), "mix-plan")
    decided = _decided(own, plan).select(F.col("key").alias(key), "size", "source_size", "target", "copies")
    return decided, plan


def _drawn(docs: DataFrame, key: str, text: str, source: str, seed: int, *more: str) -> DataFrame:
    """Per document its size, how much it leans towards inclusion (0 to 1000), and its draw."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key).cast("string"), F.col(text)), 12)
    own = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), ((bits + 0.5) / 2**52).alias("draw"), *more)
    return own.withColumn("lean", F.floor(1000 * F.col("size") / (F.col("size") + MIDDLE_SIZE)))


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")


def _decided(docs: DataFrame, plan: DataFrame) -> DataFrame:
    ranked = _with_rank(_join_plan(docs, plan))
    sampled = F.col("rank").isNotNull() & (F.col("rank") <= F.coalesce("last_rank", F.lit(1.0)))
    return ranked.withColumn("copies", F.col("whole") + sampled.cast("int"))


def expand(docs: DataFrame, plan: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with its own columns.

    Documents are compared with their source's plan where they lie; they are not shuffled.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(source).alias("_of"))
    taken = _decided(_drawn(rows, "_key", "_text", "_of", seed, "_row"), plan).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
