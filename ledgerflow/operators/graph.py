"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest
    neighbour (itself included)."""
    sym = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        edges.select(F.col("parent").alias("u"), F.col("child").alias("v"))
    )
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("child"), F.col("m").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = edges.groupBy("child").agg(F.min("parent").alias("m"))
    to_min = edges.join(m, "child").where(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent")
    )
    return to_min.unionByName(m.select("child", F.col("m").alias("parent"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every child has one parent and no parent is itself a child."""
    ends = edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    open_ = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return open_.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(
    spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 64
) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of the
    node's connected component.

    ``edges`` has the columns ``child`` and ``parent``, in any direction.
    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until every node hangs from one
    root; each round is a few shuffles of the edge list, and rounds grow with
    the logarithm of the component size. The edge list is checkpointed each
    round to the shared checkpoint folder so lineage stays short and a lost
    executor recomputes one round at most.
    """
    ensure_checkpoint_dir(spark)
    current = (
        edges.where(F.col("child") != F.col("parent"))
        .select(F.greatest("child", "parent").alias("child"), F.least("child", "parent").alias("parent"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        if _settled(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    labelled = current.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    return (
        nodes.join(labelled, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
