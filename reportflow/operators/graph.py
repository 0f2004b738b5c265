"""Subjects linked through shared business numbers: connected components on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.session import checkpoint_root

# Node names: subjects sort before business numbers, and among subjects by their id_card, so
# the least node of a component is its least id_card.
SUBJECT, BUSINESS = "0", "1"


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once per direction, as (``src``, neighbour ``dst``)."""
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _normal(edges: DataFrame) -> DataFrame:
    """Edges as (smaller, larger) pairs, without loops or repeats."""
    pairs = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return pairs.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least of the node and its neighbours."""
    nb = _undirected(edges)
    least = nb.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    linked = nb.join(least, "src").where(F.col("dst") > F.col("src"))
    return _normal(linked.select(F.col("dst").alias("src"), F.col("_m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of those neighbours."""
    lower = _undirected(edges).where(F.col("dst") < F.col("src"))
    least = lower.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = lower.join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return _normal(linked.unionByName(least.select("src", F.col("_m").alias("dst"))))


def components(edges: DataFrame) -> DataFrame:
    """Least node of the connected component of every node, as ``node, rep``.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) turn every component into a star around its least node in
    O(log^2 n) rounds, however long its chains. Each step is a grouped minimum (partial on
    each map task) and a join on the node, which adaptive execution splits when one node has
    very many links. Every round is checkpointed to the shared checkpoint folder, so the plan
    stays short and a lost executor recomputes only from the last round. Runs until the edge
    set no longer changes.
    """
    current = _normal(edges).checkpoint()
    n_current = current.count()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        n_next = nxt.count()
        if n_next == n_current and nxt.subtract(current).limit(1).count() == 0:
            break
        current, n_current = nxt, n_next
    nb = _undirected(nxt)
    return nb.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("rep")).withColumnRenamed("src", "node")


def linked_business_clusters(valid: DataFrame) -> DataFrame:
    """Group subjects that share business numbers, directly or through chains.

    Nodes are ``id_card`` and ``business_number`` values; each message links its two. Returns
    one row per ``id_card``: the least ``id_card`` of its component (``cluster_id``), the
    number of subjects and of business numbers in the component.
    """
    checkpoint_root(valid.sparkSession)
    links = valid.where(F.col("id_card").isNotNull() & F.col("business_number").isNotNull()).select(
        F.concat(F.lit(SUBJECT), F.col("id_card")).alias("src"), F.concat(F.lit(BUSINESS), F.col("business_number")).alias("dst")
    )
    reps = components(links)
    kind = F.substring(F.col("node"), 1, 1)
    sizes = reps.groupBy("rep").agg(
        F.count_if(kind == SUBJECT).alias("cluster_size"), F.count_if(kind == BUSINESS).alias("n_business_numbers")
    )
    subjects = reps.where(kind == SUBJECT).join(sizes, "rep")
    return subjects.select(
        F.expr("substring(node, 2)").alias("id_card"),
        F.expr("substring(rep, 2)").alias("cluster_id"),
        "cluster_size",
        "n_business_numbers",
    )
