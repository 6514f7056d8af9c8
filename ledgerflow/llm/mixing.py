"""Mixing sources to target weights by budgets handed down a tree.

The levels of the tree are columns, such as domain, language and source. From the
root down, each node's budget of tokens is shared among its children by weight. A
child never gets more than the documents below it can supply in ``epochs`` passes;
what it can't use goes to its siblings, and only what a whole family can't use
goes to the families beside it.

A leaf's documents are taken in the order of a seeded hash, which is another one
in each pass, until its budget is used up. The cut is found from sums over slices
of the hash range, so no task ever orders a whole leaf, and each row then decides
for itself whether it is taken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import free_prefix
from ledgerflow.operators.keys import checked_broadcast
from ledgerflow.session import ensure_checkpoint_dir

# Slices of the hash range of each leaf.
SLICES = 4096


def budgets(leaves: DataFrame, weights: Mapping[tuple[str, ...], float], total: Column, epochs: int) -> DataFrame:
    """Add ``budget`` to leaves ``l0``, ``l1``, ... with ``tokens``.

    ``weights`` gives paths from the root a share among their siblings; a path
    that isn't listed has 1.
    """
    depth = len([c for c in leaves.columns if c.startswith("l")])
    tree = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs))).withColumn("budget", total)
    for level in range(depth):
        path = [f"l{i}" for i in range(level + 1)]
        parent = path[:-1] or [F.lit(0)]
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == level + 1:
                fits = F.lit(True)
                for column, name in zip(path, names):
                    fits = fits & (F.col(column) == name)
                weight = F.when(fits, F.lit(float(value))).otherwise(weight)
        nodes = tree.groupBy(*path).agg(F.sum("room").alias("room"), F.first("budget").alias("given")).withColumn("weight", weight)
        # Children that can't use their share are those with the least room for
        # their weight; the rest divide what is left evenly.
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *path)
        used = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        share = nodes.where("weight > 0").withColumn("level", (F.col("given") - used) / sharing)
        share = share.withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
        got = share.select(*path, F.least("room", F.col("weight") * F.col("level")).alias("got"))
        tree = tree.drop("budget").join(got, path, "left").withColumn("budget", F.coalesce("got", F.lit(0.0))).drop("got")
    return tree.drop("room")


def _draw(doc_id: str, epoch: Column, seed: int) -> Column:
    """Place of a document in the order of a pass, as a non-negative long."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), F.col(doc_id)), 1)


def mix(
    spark: SparkSession, documents: DataFrame, levels: Sequence[Column], tokens: Column,
    weights: Mapping[tuple[str, ...], float], share: float = 1.0, epochs: int = 1, seed: int = 0,
) -> DataFrame:
    """The documents to train on, with ``pass_number`` from 0 (in place of a column
    of that name).

    ``share`` times the tokens of all documents are handed out. A document taken in
    several passes stands there once for each. A null level is the empty string,
    documents without tokens are taken along with their place in the order, and
    rows that share an id are taken or left together.
    """
    ensure_checkpoint_dir(spark)
    path = [f"l{i}" for i in range(len(levels))]
    named = {f"l{i}": F.coalesce(x.cast("string"), F.lit("")) for i, x in enumerate(levels)}
    sizes = documents.select(
        F.col("doc_id"), *[x.alias(n) for n, x in named.items()], F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")
    ).checkpoint()
    leaves = sizes.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
    all_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(leaves, weights, F.lit(float(all_tokens) * share), epochs)
    # Whole passes, and what is left for the beginning of one more.
    whole = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 0.5) / F.col("tokens"))).otherwise(0)
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")).drop("tokens").checkpoint()

    drawn = sizes.join(checked_broadcast(plan), path).withColumn("draw", _draw("doc_id", F.col("whole"), seed))
    slices = drawn.withColumn("slice", F.floor(F.col("draw") / F.lit((1 << 63) // SLICES)))
    sums = slices.groupBy(*path, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    before = F.sum("n").over(Window.partitionBy(*path).orderBy("slice")) - F.col("n")
    cut = sums.withColumn("before", before).where("before <= rest and before + n > rest").select(*path, "slice", "before")
    inner = slices.join(cut, [*path, "slice"])
    upto = F.sum("tokens").over(Window.partitionBy(*path).orderBy("draw", "doc_id")) + F.col("before")
    last = inner.withColumn("upto", upto).where("upto <= rest").groupBy(*path).agg(F.max("draw").alias("last"))
    # Without a document of the cut slice, the slices before it are taken whole.
    start = cut.select(*path, (F.col("slice") * F.lit((1 << 63) // SLICES) - 1).alias("start"))
    own = free_prefix(documents.columns)
    limits = plan.select(*path, "whole").join(start, path, "left").join(last, path, "left").select(
        *[F.col(c).alias(f"{own}{c}") for c in path], F.col("whole").alias(f"{own}whole"),
        F.coalesce("last", "start", F.lit(-1)).alias(f"{own}last"),
    )
    taken = documents.join(checked_broadcast(limits), [F.col(f"{own}{n}") == x for n, x in named.items()])
    more = _draw("doc_id", F.col(f"{own}whole"), seed) <= F.col(f"{own}last")
    copies = F.least(F.col(f"{own}whole") + more.cast("long"), F.lit(epochs))
    return taken.where(copies > 0).select(
        *[c for c in documents.columns if c != "pass_number"],
        F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("pass_number"),
    )
