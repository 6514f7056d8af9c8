"""Keeping stored tables current as new batches of rows arrive.

* :func:`upsert_card_milestones` keeps the card milestones table equal to a
  full recomputation, batch after batch. It stores mergeable per-key
  partial aggregates (earliest dates, first instance) next to the
  milestones, so a batch is folded in with ``min`` and never needs the
  earlier raw rows. Folding a batch twice changes nothing.
* :func:`merge_new_transactions` appends only rows not stored yet (all seven
  columns compared, NULL equal to NULL); a batch merged twice, or a merge
  retried after a partial write, leaves each distinct row stored once.
* :func:`append_new_replies` appends exchange-rate replies not stored yet.

Stored tables are only ever added to: the milestone store writes each run
as a new numbered version (readers take the latest complete one) and the
append-only tables grow by new files. Nothing earlier is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators.cards import SHIPPED
from ledgerflow.sources import rates as R
from ledgerflow.sources.files import exists, list_dirs

STATE_SCHEMAS = {
    "cards": "card_id bigint, ordered_date timestamp_ntz",
    "instances": "card_id bigint, first struct<creation_date: timestamp_ntz, id: bigint>, "
                 "activation_date timestamp_ntz",
    "shipped": "card_instance_id bigint, shipped_at timestamp_ntz",
    "first_use": "card_id bigint, first_used_date timestamp_ntz",
}
STATE_KEYS = {"cards": "card_id", "instances": "card_id", "shipped": "card_instance_id", "first_use": "card_id"}
MILESTONES = "milestones"


def batch_partials(
    cards: DataFrame, instances: DataFrame, shipping: DataFrame, txs: DataFrame
) -> dict[str, DataFrame]:
    """Per-key partial aggregates of one batch of the four card tables."""
    return {
        "cards": cards.groupBy(F.col("id").alias("card_id")).agg(F.min("creation_date").alias("ordered_date")),
        "instances": instances.groupBy("card_id").agg(
            F.min(F.struct("creation_date", "id")).alias("first"),
            F.min("activation_date").alias("activation_date"),
        ),
        "shipped": shipping.where((F.col("status") == SHIPPED) & F.col("creation_date").isNotNull())
        .groupBy("card_instance_id")
        .agg(F.min("creation_date").alias("shipped_at")),
        "first_use": txs.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.min("tx_date").alias("first_used_date")),
    }


def _merge(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Fold two partial tables: the earliest value of every column per key."""
    values = [c for c in new.columns if c != key]
    return old.unionByName(new).groupBy(key).agg(*[F.min(c).alias(c) for c in values])


def assemble_milestones(state: dict[str, DataFrame]) -> DataFrame:
    """Milestones from the partial aggregates, as in the full computation."""
    inst = state["instances"]
    issued = inst.select("card_id", F.col("first.id").alias("card_instance_id")).join(
        state["shipped"], "card_instance_id"
    ).select("card_id", F.col("shipped_at").alias("issued_date"))
    return (
        state["cards"]
        .join(issued, "card_id", "left")
        .join(inst.select("card_id", "activation_date"), "card_id", "left")
        .join(state["first_use"], "card_id", "left")
        .select("card_id", "ordered_date", "issued_date", "activation_date", "first_used_date")
    )


def _versions(spark: SparkSession, store: str) -> list[int]:
    """Complete versions of the store: those whose milestones were committed."""
    done = []
    for name in list_dirs(spark, store):
        if name.startswith("v=") and exists(spark, f"{store}/{name}/{MILESTONES}/_SUCCESS"):
            done.append(int(name[2:]))
    return sorted(done)


def _next_version(spark: SparkSession, store: str) -> int:
    """One above every version folder, also those an interrupted run left."""
    started = [int(name[2:]) for name in list_dirs(spark, store) if name.startswith("v=")]
    return 1 + max(started, default=0)


def read_state(spark: SparkSession, store: str) -> tuple[int, dict[str, DataFrame]] | None:
    versions = _versions(spark, store)
    if not versions:
        return None
    v = versions[-1]
    return v, {
        name: spark.read.schema(schema).parquet(f"{store}/v={v:06d}/{name}")
        for name, schema in STATE_SCHEMAS.items()
    }


def read_milestones(spark: SparkSession, store: str) -> DataFrame:
    """The latest committed milestones table of the store."""
    v = _versions(spark, store)[-1]
    return spark.read.parquet(f"{store}/v={v:06d}/{MILESTONES}")


def upsert_card_milestones(
    spark: SparkSession, store: str,
    cards: DataFrame, instances: DataFrame, shipping: DataFrame, txs: DataFrame,
) -> DataFrame:
    """Fold one batch of card rows into the store and return the milestones.

    A later batch may bring an earlier date, a new first instance or a card's
    first row; every date is recomputed per key from the merged partials.
    The new version's milestones are written last: their ``_SUCCESS`` marker
    commits the version.
    """
    partials = batch_partials(cards, instances, shipping, txs)
    previous = read_state(spark, store)
    base = f"{store}/v={_next_version(spark, store):06d}"
    merged = {}
    for name, part in partials.items():
        table = part if previous is None else _merge(previous[1][name], part, STATE_KEYS[name])
        table.write.parquet(f"{base}/{name}")
        merged[name] = spark.read.schema(STATE_SCHEMAS[name]).parquet(f"{base}/{name}")
    assemble_milestones(merged).write.parquet(f"{base}/{MILESTONES}")
    return spark.read.parquet(f"{base}/{MILESTONES}")


def _null_safe_match(left: DataFrame, right: DataFrame, columns) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


MONTH_PARTITION = "tx_month"
NO_MONTH = "none"


def _month_key(col: F.Column) -> F.Column:
    """Partition value of a transaction: its calendar month, or ``none``."""
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit(NO_MONTH))


def merge_new_transactions(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Append the batch's distinct rows that the stored table lacks; return the table.

    The store is partitioned by transaction month, and a batch is compared
    only with the stored months it touches: its distinct months (a short
    list) become a partition filter on the scan, so a merge reads the
    affected months rather than the whole store. New rows are
    range-partitioned by (month, row hash) before writing: about one file per
    month touched, and a month with very many rows still spreads over several
    writers.
    """
    cols = [f.name for f in schemas.CARD_TRANSACTIONS.fields]
    rows = batch.select(*cols).distinct().withColumn(MONTH_PARTITION, _month_key(F.col("tx_date")))
    if exists(spark, table):
        months = [r[0] for r in rows.select(MONTH_PARTITION).distinct().collect()]
        stored = _read_store(spark, table).where(F.col(MONTH_PARTITION).isin(months))
        match = _null_safe_match(rows, stored, cols) & (rows[MONTH_PARTITION] == stored[MONTH_PARTITION])
        rows = rows.join(stored, match, "left_anti")
    (
        rows.repartitionByRange(MONTH_PARTITION, F.xxhash64(*cols))
        .write.mode("append").partitionBy(MONTH_PARTITION).parquet(table)
    )
    return _read_store(spark, table).select(*cols)


STORE_SCHEMA = T.StructType(
    list(schemas.CARD_TRANSACTIONS.fields) + [T.StructField(MONTH_PARTITION, T.StringType())]
)


def _read_store(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(table)


def append_new_replies(spark: SparkSession, table: str, snapshots: DataFrame) -> DataFrame:
    """Flatten and append replies whose ``snapshot_id`` is not stored yet."""
    new = snapshots
    if exists(spark, table):
        stored_ids = spark.read.parquet(table).select("snapshot_id").distinct()
        new = snapshots.join(stored_ids, "snapshot_id", "left_anti")
    R.usd_rates_history(new).write.mode("append").parquet(table)
    return spark.read.parquet(table)


# Reference SQL (DuckDB, tables as views under their names): what the merged
# transactions store must hold once every batch has been merged.

DISTINCT_TRANSACTIONS_SQL = """
SELECT DISTINCT id, card_id, tx_date, merchant_name, status, transaction_amount, transaction_currency
FROM card_transactions
"""
