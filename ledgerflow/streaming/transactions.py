"""Streaming card-transaction counters.

Transaction records arrive as files. Repeats can arrive in any later batch
or after a restart, so distinctness is kept in checkpointed state:

* per-merchant, per-status counts of distinct ``(id, merchant, status)``
  triples (:func:`start_merchant_tx_counts`);
* each card's first-use date and distinct transaction count
  (:func:`start_card_first_use`). The earliest date must see *every* row,
  late ones included, while the count must see each id once, so the two are
  separate aggregations whose logs are joined when read.

Results are update-mode aggregates written to change logs (see
:mod:`ledgerflow.streaming.changelog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.streaming import changelog
from ledgerflow.streaming.sinks import AVAILABLE_NOW, upsert_log


def read_transactions(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of transaction records from files arriving in ``source``."""
    reader = spark.readStream.schema(schemas.CARD_TRANSACTIONS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_merchant_tx_counts(
    txs: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep distinct-transaction counts per (merchant, status) current.

    Every distinct triple is remembered, so a repeat never counts again,
    however late it arrives.
    """
    counts = (
        txs.dropDuplicates(["id", "merchant_name", "status"])
        .groupBy("merchant_name", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return upsert_log(counts, f"{out_dir}/merchant_tx_counts", f"{checkpoint_dir}/merchant_tx_counts",
                      trigger, "merchant_tx_counts", ["merchant_name", "status"])


def start_card_first_use(
    txs: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Keep each card's first-use date and distinct transaction count current.

    Rows without a card or a date are skipped. Two queries: the earliest
    date over all rows, and the count over distinct ``(card_id, id)``.
    """
    usable = txs.where(F.col("card_id").isNotNull() & F.col("tx_date").isNotNull())
    first = usable.groupBy("card_id").agg(F.min("tx_date").alias("first_used_date"))
    ids = usable.dropDuplicates(["card_id", "id"]).groupBy("card_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return [
        upsert_log(first, f"{out_dir}/card_first_use", f"{checkpoint_dir}/card_first_use", trigger,
                   "card_first_use", ["card_id"]),
        upsert_log(ids, f"{out_dir}/card_id_counts", f"{checkpoint_dir}/card_id_counts", trigger,
                   "card_id_counts", ["card_id"]),
    ]


def merchant_tx_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-merchant, per-status counts."""
    return changelog.current(spark, f"{out_dir}/merchant_tx_counts", ["merchant_name", "status"])


def card_first_use_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current first-use date and distinct transaction count per card."""
    first = changelog.current(spark, f"{out_dir}/card_first_use", ["card_id"])
    ids = changelog.current(spark, f"{out_dir}/card_id_counts", ["card_id"])
    return first.join(ids, "card_id").select("card_id", "first_used_date", "n_ids")


# Reference SQL (DuckDB, tables as views under their names) stating the final
# state of the streaming card counters; the tests compare the jobs with it.

CARD_FIRST_USE_SQL = """
SELECT card_id, min(tx_date) AS first_used_date, count(DISTINCT id) AS n_ids
FROM card_transactions WHERE card_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY card_id
"""
