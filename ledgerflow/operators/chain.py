"""The main chain among competing blocks, and what its pages earned.

Two blocks can be found at the same height; sooner or later one of them is given up.
The main chain is the highest block with all its ancestors. Ancestors are found by
pointer doubling: each round joins the links with themselves, so that they reach
twice as far back, and a chain of any length takes a logarithmic number of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.keys import broadcast_within, first_per_key
from ledgerflow.operators.pages import CHECKED_PAGES_CTE, accepted_fetches, fee_columns
from ledgerflow.session import ensure_checkpoint_dir

# Doublings from one checkpoint to the next.
DOUBLINGS = 3


def main_chain(spark: SparkSession, headers: DataFrame) -> DataFrame:
    """``block_hash`` of every block of the main chain.

    The tip is the highest block; of several, the one received first, then the one
    with the smallest hash. A block's parent is the header that its ``prev_hash``
    names, if it lies one height below. The chain ends where a parent is missing.
    """
    ensure_checkpoint_dir(spark)
    tip = headers.orderBy(F.desc("block_height"), "received_at", "block_hash").limit(1).select("block_hash")
    parents = headers.select(F.col("block_hash").alias("prev_hash"), (F.col("block_height") + 1).alias("block_height"))
    links = headers.join(parents, ["prev_hash", "block_height"], "left_semi").select(
        "block_hash", F.col("prev_hash").alias("ancestor")
    )
    found, links = tip.checkpoint(), links.checkpoint()
    lowest, highest, n = headers.agg(F.min("block_height"), F.max("block_height"), F.count(F.lit(1))).first()
    reach = 1
    while reach <= (highest or 0) - (lowest or 0):
        for _ in range(DOUBLINGS):
            # ``found`` reaches as far back as the links do; following them doubles it.
            further = found.join(broadcast_within(links, n), "block_hash").select(F.col("ancestor").alias("block_hash"))
            found = found.unionByName(further)
            onward = links.select(F.col("block_hash").alias("ancestor"), F.col("ancestor").alias("beyond"))
            links = links.join(broadcast_within(onward, n), "ancestor").select("block_hash", F.col("beyond").alias("ancestor"))
            reach *= 2
        found, links = found.checkpoint(), links.checkpoint()
    return found


def main_chain_fees(
    spark: SparkSession, pages: DataFrame, page_blocks: DataFrame, headers: DataFrame
) -> DataFrame:
    """Pages, transactions and fees of each delivered block, and whether the block is
    part of the main chain.

    A page that was delivered again counts once per block; another block at the same
    height counts apart. Pages of an unknown block are left out. Counts and fees are
    taken from each page before the shuffle, so transaction lists stay in place.
    """
    counted = accepted_fetches(pages).select("block_height", "page", "fetch_id", *fee_columns(F.col("data.list")))
    known = page_blocks.where("block_hash IS NOT NULL").select("fetch_id", "block_hash")
    delivered = first_per_key(
        counted.join(known, "fetch_id"), ["block_height", "block_hash", "page"], [F.col("fetch_id")]
    )
    blocks = delivered.groupBy("block_height", "block_hash").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n").alias("n_txs"),
        F.coalesce(F.sum("total_fees"), F.lit(0)).cast("long").alias("total_fees"),
    )
    chain = main_chain(spark, headers).withColumn("on_main_chain", F.lit(True))
    return blocks.join(chain, "block_hash", "left").select(
        "block_height", "block_hash", F.coalesce("on_main_chain", F.lit(False)).alias("on_main_chain"),
        "n_pages", "n_txs", "total_fees",
    )


# Reference SQL (DuckDB, tables as views under their names) for the report above;
# it walks the chain one block at a time.

MAIN_CHAIN_FEES_SQL = f"""
WITH RECURSIVE {CHECKED_PAGES_CTE},
chain AS (
    (SELECT block_hash, prev_hash, block_height FROM block_headers
     ORDER BY block_height DESC, received_at, block_hash LIMIT 1)
    UNION ALL
    SELECT h.block_hash, h.prev_hash, h.block_height
    FROM chain c JOIN block_headers h ON h.block_hash = c.prev_hash AND h.block_height = c.block_height - 1
), delivered AS (
    SELECT c.block_height, b.block_hash, c.page, arg_min(c.lst, c.fetch_id) AS lst
    FROM checked c JOIN page_blocks b USING (fetch_id)
    WHERE c.reason IS NULL AND b.block_hash IS NOT NULL
    GROUP BY ALL
)
SELECT block_height, block_hash, block_hash IN (SELECT block_hash FROM chain) AS on_main_chain,
       count(*) AS n_pages, CAST(sum(len(lst)) AS BIGINT) AS n_txs,
       CAST(coalesce(sum(list_sum(list_transform(lst, lambda x: x.fee))), 0) AS BIGINT) AS total_fees
FROM delivered GROUP BY block_height, block_hash
"""
