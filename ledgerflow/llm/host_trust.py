"""URL verdicts from rules and from trust that spreads over links between hosts.

Hosts that the rules allow pass trust on along their links; hosts that the rules
block pass distrust on against the links, to the hosts that point at them. Both
are personalised PageRanks over host edges. A host whose distrust outweighs its
trust is blocked where no rule speaks for the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.keys import broadcast_within, checked_broadcast
from ledgerflow.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING, CHECKPOINT_EVERY, EDGES_PER_TASK = 0.85, 4, 1_000_000
# Ranks are final when none changes by more than this part of itself from one
# checkpoint to the next. Verdicts compare two ranks of a host, however small.
TOLERANCE = 1e-3


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (like ``example.com/en/``) that fits, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, ``source``, ``target`` and their number ``n``,
    from the absolute and protocol-relative links of the pages' HTML."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*href\s*=\s*["']?((?:https?:)?//[^\s"'<>]+)"""), F.lit(1))
    found = pages.select(url_host(F.col("url")).alias("source"), F.explode(links).alias("link"))
    target = url_host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link"))).otherwise(F.col("link")))
    return (
        found.select("source", target.alias("target")).where("source != target and source != '' and target != ''")
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    )


def spread(spark: SparkSession, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRanks ``kind``, ``host``, ``rank`` from ``seeds`` (``kind``,
    ``host``, ``weight``) along ``edges`` (``kind``, ``source``, ``target``, ``n``).

    Each kind of rank has its own seeds and edges; all are worked out together. What
    reaches a host without links ends there. Rounds go on until every host that can be
    reached has its final rank.
    """
    ensure_checkpoint_dir(spark)
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    home = seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank"))
    out = edges.groupBy("kind", "source").agg(F.sum("n").alias("out"))
    shares = edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("out")).alias("share")
    ).checkpoint()
    n_edges = shares.count()
    # Hundreds of small files a round would cost more than the ranks themselves.
    tasks = 1 + n_edges // EDGES_PER_TASK

    def gathered(ranks: DataFrame) -> DataFrame:
        return ranks.coalesce(tasks).checkpoint()

    shares = broadcast_within(gathered(shares), n_edges)
    home = gathered(home)
    back = home.withColumn("rank", (1 - DAMPING) * F.col("rank"))
    ranks, change = home, 1.0
    while change > TOLERANCE:
        before = ranks
        for _ in range(CHECKPOINT_EVERY):
            moved = ranks.join(shares, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank")
            )
            ranks = moved.unionByName(back).coalesce(tasks).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = gathered(ranks)
        both = ranks.withColumn("old", F.lit(0.0)).unionByName(
            before.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("old"))
        )
        sums = both.coalesce(tasks).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old"))
        # A host reached for the first time changes by its whole rank.
        change = sums.agg(F.max(F.try_divide(F.abs(F.col("rank") - F.col("old")), F.col("rank")))).first()[0] or 0.0
    return ranks


def url_verdicts(
    spark: SparkSession, pages: DataFrame, allow: Sequence[str], block: Sequence[str],
    more_links: DataFrame | None = None, most_distrust: float = 0.5,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``distrust``.

    ``verdict`` is allow or block by the longest rule that fits. Other pages are
    blocked if ``distrust``, the share of distrust in all that reached their host, is
    above ``most_distrust``; hosts that nothing reached are allowed. ``more_links``
    adds host links known from elsewhere.
    """
    ensure_checkpoint_dir(spark)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("rule", rule_of(F.col("host"), F.col("path"), [*allow, *block]))
    ruled = judged.where("rule is not null").groupBy("host").agg(
        F.sum(F.col("rule").isin(*allow).cast("double")).alias("allowed"),
        F.sum(F.col("rule").isin(*block).cast("double")).alias("blocked"),
    ).checkpoint()
    links = page_links(pages)
    if more_links is not None:
        links = links.unionByName(more_links).groupBy("source", "target").agg(F.sum("n").alias("n"))
    links = links.checkpoint()
    edges = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n")
    )
    seeds = ruled.select(F.explode(F.create_map(
        F.lit("trust"), F.col("allowed"), F.lit("distrust"), F.col("blocked")
    )).alias("kind", "weight"), "host").where("weight > 0")
    bad = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0))
    hosts = spread(spark, edges, seeds).groupBy("host").agg(F.try_divide(bad, F.sum("rank")).alias("distrust"))
    verdict = (
        F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
        .when(F.col("distrust") > most_distrust, "block").otherwise("allow")
    )
    # Pages crowd on a few hosts, so they stay where they are while hosts are few enough.
    return judged.join(checked_broadcast(hosts), "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "distrust")
