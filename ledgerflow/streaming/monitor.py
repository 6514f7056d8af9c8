"""The whole block monitor as one stream.

Each batch of fetched pages is checked, told apart from pages that arrived before, and
stored: clean transactions, fee statistics, rejects, the completeness of the blocks it
touched, alerts for unusual fees, and one line per fetch that accounts for it. All of
this is committed together (see :mod:`ledgerflow.streaming.batch_store`), and which
pages were seen is read from the same tables. So wherever a run is stopped, the next
one goes on with neither gaps nor repeats.

Fetches must arrive in the order of ``fetch_id``; the first copy of a page is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators import pages as P
from ledgerflow.operators.keys import checked_broadcast, first_per_key
from ledgerflow.streaming.batch_store import Batch, BatchStore
from ledgerflow.streaming.changelog import BATCH_COLUMN, COMPACT_EVERY, latest, tagged
from ledgerflow.streaming.sinks import AVAILABLE_NOW

FETCHES = "fetch_id long, outcome string, block_height long, page int, page_total int, n_txs int, n_stored int"
PAGE_STATS = "block_height long, page int, n long, total_fees long, avg_fee long"
BLOCK_FEES = f"block_height long, n_means long, sum_means double, sum_squares double, {BATCH_COLUMN} long"
# Blocks whose pages tell what fees are usual, and deviations from which on a page is
# unusual.
LOOKBACK_BLOCKS, THRESHOLD = 6, 3.0
# Tables with a row per block that later batches may replace, and those that only grow.
BY_BLOCK = ("block_state", "block_fees", "block_alerts")
GROWING = ("fetches", "transactions", "page_fee_stats", "rejects")


def _page_figures(pages: DataFrame) -> DataFrame:
    """The checks and figures of each fetch, without its transactions."""
    return P.page_checks(pages).select(
        "fetch_id", "received_at", "reason", "block_height", "page", "page_total",
        F.size("data.list").alias("n_txs"), *P.fee_columns(F.col("data.list")),
    )


def _decisions(store: BatchStore, checked: DataFrame) -> DataFrame:
    """What becomes of each fetch of a batch, given its :func:`_page_figures`.

    A kept page is looked up among the stored pages of the batch's range of heights
    only, so old files are skipped.
    """
    accepted = checked.where("reason IS NULL")
    low, high = accepted.agg(F.min("block_height"), F.max("block_height")).first()
    seen = store.read("fetches", FETCHES).where(
        (F.col("outcome") == "kept") & F.col("block_height").between(F.lit(low).cast("long"), F.lit(high).cast("long"))
    )
    new = first_per_key(accepted, P.PAGE_KEY, [F.col("fetch_id")]).join(seen, list(P.PAGE_KEY), "left_anti")
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected").when(F.col("kept"), "kept").otherwise("repeated")
    )
    kept = new.select("fetch_id", F.lit(True).alias("kept"))
    return checked.join(kept, "fetch_id", "left").withColumn("outcome", outcome).drop("kept")


def _account(batch: Batch, decided: DataFrame, stored: DataFrame) -> DataFrame:
    """One line per fetch; fails if a kept transaction is missing from what was stored."""
    counted = stored.groupBy(*P.PAGE_KEY).agg(F.count(F.lit(1)).cast("int").alias("n_found"))
    accepted = F.col("outcome") != "rejected"
    n_stored = F.when(F.col("outcome") == "kept", F.coalesce("n_found", F.lit(0))).otherwise(F.lit(0))
    fetches = batch.write("fetches", decided.join(counted, list(P.PAGE_KEY), "left").select(
        "fetch_id", "outcome", *[F.when(accepted, F.col(c)).alias(c) for c in ("block_height", "page", "page_total", "n_txs")],
        n_stored.alias("n_stored"),
    ))
    missing = fetches.where("outcome = 'kept' AND n_stored <> n_txs").count()
    if missing:
        raise RuntimeError(f"batch {batch.number}: {missing} pages were not stored completely")
    return fetches


def _update_alerts(store: BatchStore, batch: Batch, new_stats: DataFrame, touched: DataFrame) -> None:
    """Judge again the pages of all blocks whose usual fees the batch has changed."""
    stats = store.read("page_fee_stats", PAGE_STATS).join(touched, "block_height", "left_semi").unionByName(new_stats)
    fresh = batch.write("block_fees", tagged(P.block_fee_sums(stats), batch.number))
    known = latest(store.read("block_fees", BLOCK_FEES).unionByName(fresh), ["block_height"])
    lowest = touched.agg(F.min("block_height")).first()[0]
    since = F.col("block_height") >= F.lit(lowest).cast("long")
    earlier = known.where(~since).orderBy(F.desc("block_height")).limit(LOOKBACK_BLOCKS)
    nearby = known.where(since).unionByName(earlier)
    reached = Window.orderBy("block_height").rowsBetween(-LOOKBACK_BLOCKS, 0)
    changed = nearby.withColumn("changed", F.max(F.col(BATCH_COLUMN) == batch.number).over(reached))
    changed = changed.where(since & F.col("changed")).select("block_height")
    judged = (
        store.read("page_fee_stats", PAGE_STATS).where(since).unionByName(new_stats).join(changed, "block_height", "left_semi")
    )
    found = P.fee_anomalies(judged, P.fee_baselines(nearby, LOOKBACK_BLOCKS), THRESHOLD)
    alerts = found.groupBy("block_height").agg(
        F.collect_list(F.struct(*[c for c in found.columns if c != "block_height"])).alias("alerts")
    )
    # A block without alerts gets an empty list, which takes back earlier ones.
    batch.write("block_alerts", tagged(changed.join(alerts, "block_height", "left"), batch.number))


def store_batch(store: BatchStore, pages: DataFrame, number: int) -> None:
    """Take in one batch of fetched pages; does nothing if it was taken in before."""
    if store.has(number):
        return
    batch = store.begin(number)
    # Looked at several times, so the pages are read for them once.
    checked = _page_figures(pages).persist()
    try:
        decided = batch.write("decisions", _decisions(store, checked))
    finally:
        checked.unpersist()
    kept = decided.where("outcome = 'kept'")
    lists = P.accepted_fetches(pages).join(checked_broadcast(kept.select("fetch_id")), "fetch_id", "left_semi")
    # A few large files may bring all pages: dealt out anew, every core gets its share of them.
    stored = batch.write("transactions", P.normalize_transactions(lists.repartition("fetch_id")))
    fetches = _account(batch, decided, stored)
    batch.write("rejects", decided.where("reason IS NOT NULL").select("fetch_id", "received_at", "reason"))
    new_stats = batch.write("page_fee_stats", kept.select("block_height", "page", "n", "total_fees", "avg_fee"))
    touched = checked_broadcast(kept.select("block_height").distinct())
    seen = store.read("fetches", FETCHES).unionByName(fetches).where("outcome = 'kept'")
    blocks = P.block_completeness(seen.join(touched, "block_height", "left_semi"))
    batch.write("block_state", tagged(blocks, number))
    _update_alerts(store, batch, new_stats, touched)
    batch.commit()


def compact(store: BatchStore) -> None:
    """Merge the batches of every table, so that reading stays as fast as at first."""
    for table in BY_BLOCK:
        store.compact(table, lambda rows: latest(rows, ["block_height"]))
    for table in GROWING:
        store.compact(table)


def start_monitor(
    pages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Run the monitor over a stream of fetched pages, storing its tables in ``out_dir``."""

    def take_in(batch: DataFrame, number: int) -> None:
        store = BatchStore(batch.sparkSession, out_dir)
        store_batch(store, batch, number)
        if number % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(store)

    return (
        pages.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{checkpoint_dir}/monitor")
        .queryName("block_monitor").trigger(**trigger).start()
    )


def fetch_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of every fetch, and how many transactions it added."""
    return BatchStore(spark, out_dir).read("fetches", FETCHES).drop("page_total")


def stored_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the growing tables: ``transactions``, ``page_fee_stats`` or ``rejects``."""
    return BatchStore(spark, out_dir).read(table)


def block_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Completeness of every block."""
    return latest(BatchStore(spark, out_dir).read("block_state"), ["block_height"]).drop(BATCH_COLUMN)


def fee_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pages with unusual fees, as judged by everything that has arrived."""
    alerts = latest(BatchStore(spark, out_dir).read("block_alerts"), ["block_height"])
    return alerts.select("block_height", F.inline("alerts"))


# Reference SQL (DuckDB, tables as views under their names) for the account of all
# fetches; the tests compare the monitor with it.

FETCH_ACCOUNTS_SQL = f"""
WITH {P.CHECKED_PAGES_CTE}
SELECT fetch_id,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN k.fetch_id IS NOT NULL THEN 'kept' ELSE 'repeated' END AS outcome,
       CASE WHEN c.reason IS NULL THEN c.block_height END AS block_height,
       CASE WHEN c.reason IS NULL THEN c.page END AS page,
       CASE WHEN c.reason IS NULL THEN CAST(len(c.lst) AS INTEGER) END AS n_txs,
       CASE WHEN k.fetch_id IS NOT NULL THEN CAST(len(c.lst) AS INTEGER) ELSE 0 END AS n_stored
FROM checked c LEFT JOIN (SELECT fetch_id FROM kept) k USING (fetch_id)
"""
