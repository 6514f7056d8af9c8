"""Exchange-rate replies to rate tables.

A reply's body is JSON ``{"rates": {SYMBOL: units per 1 USD, ...}, "base": "USD",
"date": "YYYY-MM-DD"}``. The reports convert an amount to US dollars by
dividing it by the symbol's rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The reply with the greatest ``fetched_at``; ties go to the greatest id.

    A top-1 over the whole table: Spark plans it as a per-partition limit
    followed by a one-row merge, so no full sort or shuffle of the table.
    """
    return snapshots.orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).limit(1)


def _explode_rates(snapshots: DataFrame, *keep: str) -> DataFrame:
    body = F.from_json("body", schemas.RATE_BODY)
    return (
        snapshots.select(*keep, body.alias("_body"))
        .select(*keep, "_body.date", F.explode("_body.rates").alias("symbol", "dollar"))
    )


def usd_rates_latest(snapshots: DataFrame) -> DataFrame:
    """``(symbol, dollar)`` for every key of the latest reply, nothing filtered."""
    return _explode_rates(latest_snapshot(snapshots)).select("symbol", "dollar")


def usable_rates(rates: DataFrame) -> DataFrame:
    """Rates that can divide an amount: non-NULL and non-zero."""
    return rates.where(F.col("dollar").isNotNull() & (F.col("dollar") != 0))


def usd_rates_history(snapshots: DataFrame) -> DataFrame:
    """One row per key of every reply, with the reply's id, fetch time and date."""
    return _explode_rates(snapshots, "snapshot_id", "fetched_at").select(
        "snapshot_id",
        "fetched_at",
        F.to_date("date").alias("rate_date"),
        "symbol",
        "dollar",
    )


def rate_intervals(snapshots: DataFrame) -> DataFrame:
    """When each symbol's rate is in force: ``[valid_from, valid_to)`` per reply.

    For a symbol, only replies holding a usable (non-NULL, non-zero) value
    count. A reply's value holds from its ``fetched_at`` until the next such
    reply of that symbol; among replies fetched at the same instant the
    greatest ``snapshot_id`` wins. The table has one row per (reply, symbol),
    so it grows with the number of replies, not with the transactions.
    """
    usable = usable_rates(usd_rates_history(snapshots))
    per_instant = usable.groupBy("symbol", "fetched_at").agg(
        F.max_by("dollar", "snapshot_id").alias("dollar")
    )
    w = Window.partitionBy("symbol").orderBy("fetched_at")
    return per_instant.select(
        "symbol",
        "dollar",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the
# rate tables hold; the tests compare the jobs above with it.

RATE_ENTRIES_SQL = """
SELECT snapshot_id, fetched_at, body,
       unnest(map_entries(json_transform(body, '{"rates": "MAP(VARCHAR, DOUBLE)"}').rates)) AS e
FROM rate_snapshots
"""

LATEST_RATES_SQL = f"""
WITH latest AS (
    SELECT * FROM rate_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
), entries AS ({RATE_ENTRIES_SQL.replace('FROM rate_snapshots', 'FROM latest')})
SELECT e.key AS symbol, e.value AS dollar FROM entries
"""

USD_RATES_LATEST_SQL = LATEST_RATES_SQL

USD_RATES_HISTORY_SQL = f"""
WITH entries AS ({RATE_ENTRIES_SQL})
SELECT snapshot_id, fetched_at,
       CAST(json_extract_string(body, '$.date') AS DATE) AS rate_date,
       e.key AS symbol, e.value AS dollar
FROM entries
"""
