"""Completed spend in US dollars.

Spend is counted on distinct transaction tuples with status exactly
``completed``; an id with two different amounts counts both, negative
amounts (refunds) count, and an amount whose currency has no usable rate
converts to NULL and adds nothing. A card with only such spend has a NULL
total, ranked last.

The rate table (one row per currency of the latest reply) is broadcast
after counting it, so converting never shuffles the transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import month_start, usd_value
from ledgerflow.operators.keys import broadcast_within, checked_broadcast
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.rates import usable_rates

COMPLETED = "completed"
SPEND_TUPLE = ("id", "card_id", "transaction_amount", "transaction_currency", "status")
DATED_SPEND_TUPLE = ("id", "card_id", "tx_date", "transaction_amount", "transaction_currency", "status")


def completed_tuples(txs: DataFrame, columns=SPEND_TUPLE) -> DataFrame:
    """Distinct tuples of ``columns`` among completed rows.

    The status filter sits below the distinct, so it reaches the Parquet scan.
    """
    return txs.where(F.col("status") == COMPLETED).select(*columns).distinct()


def with_usd(tuples: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``dollar`` (units per USD) and ``usd`` to each tuple.

    The currency is matched to the symbol exactly; a missing, NULL or zero
    rate gives a NULL ``usd``.
    """
    lookup = checked_broadcast(
        rates.select(F.col("symbol").alias("transaction_currency"), "dollar")
    )
    return tuples.join(lookup, "transaction_currency", "left").withColumn(
        "usd", usd_value("transaction_amount", "dollar")
    )


def card_spend_totals(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed USD spend and tuple count of every card (NULL card one group)."""
    return (
        with_usd(completed_tuples(txs), rates)
        .groupBy("card_id")
        .agg(F.sum("usd").alias("total_spent"), F.count(F.lit(1)).alias("n_transactions"))
    )


def top_spending_cards(txs: DataFrame, rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cards with the highest completed USD spend, NULL totals last.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``k`` and only those reach the final merge.
    """
    return (
        card_spend_totals(txs, rates)
        .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("card_id"))
        .limit(k)
        .select("card_id", "total_spent")
    )


def descending_rank(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly greater ``value``, and
    ``n_ranked``, the number of rows ranked.

    A global ``rank()`` window would send every row to one task. Instead Spark
    deals the distinct values out by range, into as many ranges as shuffles of
    the session have partitions, and the dealt values are checkpointed. Rows per
    range give each range's offset, and ranks inside a range come from a window
    over distinct values (a value shared by many rows is one row there).
    ``value`` must be non-NULL; ``df`` is read three times, so pass a
    checkpointed or stored frame.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = (
        counts.repartitionByRange(F.desc(value))
        .withColumn("_rng", F.spark_partition_id())
        .checkpoint()
    )
    # One row per range: the rows of the ranges before it, all with greater values.
    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_rng").agg(F.sum("_cnt").alias("_range_rows")).select(
        "_rng", F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_rng").orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = ranged.join(F.broadcast(offsets), "_rng").select(
        value,
        (F.col("_offset") + F.coalesce(F.sum("_cnt").over(within), F.lit(0)) + 1).alias("rank"),
    )
    return df.join(ranks, value).withColumn("n_ranked", F.lit(df.count()).cast("long"))


def card_spend_rank(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Every card with a spend total, ranked on the total rounded to 4 places.

    Ties share a rank; ``pct_rank`` = (rank - 1) / (M - 1) over the M ranked
    cards, 0 when M is 1. The per-card totals are checkpointed to the shared
    folder once, since ranking reads them three times.
    """
    ensure_checkpoint_dir(txs.sparkSession)
    totals = (
        card_spend_totals(txs, rates)
        .where(F.col("card_id").isNotNull() & F.col("total_spent").isNotNull())
        .select("card_id", "total_spent", F.round("total_spent", 4).alias("_rounded"))
        .checkpoint()
    )
    ranked = descending_rank(totals, "_rounded")
    return ranked.select(
        "card_id",
        "total_spent",
        F.col("rank").cast("int").alias("spend_rank"),
        F.when(F.col("n_ranked") <= 1, F.lit(0.0))
        .otherwise((F.col("rank") - 1) / (F.col("n_ranked") - 1))
        .alias("pct_rank"),
    )


def merchant_spend_usd(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed spend per merchant in USD with its distinct transaction count."""
    tuples = completed_tuples(
        txs, ("id", "merchant_name", "transaction_amount", "transaction_currency", "status")
    )
    per_id = with_usd(tuples, rates).groupBy("merchant_name", "id").agg(
        F.sum("usd").alias("usd")
    )
    return per_id.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("usd").alias("total_usd"),
    )


def spend_by_currency(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed spend per transaction currency, in that currency and in USD."""
    return (
        with_usd(completed_tuples(txs), rates)
        .groupBy("transaction_currency")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("transaction_amount").alias("total_amount"),
            F.max("dollar").alias("rate"),
            F.sum("usd").alias("total_usd"),
        )
    )


def _card_day_tuples_usd(txs: DataFrame, rates: DataFrame) -> DataFrame:
    tuples = completed_tuples(txs, DATED_SPEND_TUPLE).where(
        F.col("card_id").isNotNull() & F.col("tx_date").isNotNull()
    )
    return with_usd(tuples, rates)


def card_monthly_spend(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed USD spend per card and calendar month."""
    return (
        _card_day_tuples_usd(txs, rates)
        .groupBy("card_id", month_start("tx_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("usd").alias("total_usd"))
    )


def rolling_30d_card_spend(txs: DataFrame, rates: DataFrame, days: int = 30) -> DataFrame:
    """Per card and spending day: the day's USD spend and the trailing total.

    The window runs over one card's *daily* rows (a few hundred per card at
    most), never over its transactions.
    """
    daily = (
        _card_day_tuples_usd(txs, rates)
        .groupBy("card_id", F.to_date("tx_date").alias("day"))
        .agg(F.coalesce(F.sum("usd"), F.lit(0.0)).alias("day_usd"))
    )
    w = (
        Window.partitionBy("card_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select("card_id", "day", "day_usd", F.sum("day_usd").over(w).alias("rolling_30d_usd"))


def dated_rate_lookup(intervals: DataFrame) -> DataFrame:
    """Index closed rate intervals by (symbol, day) for an as-of join.

    Each interval ``[valid_from, valid_to)`` is listed under every calendar
    day it touches, so a transaction finds its interval with an equi-join on
    (currency, day) and one range test. With daily replies an interval
    touches one or two days, so the index has a few rows per reply and
    symbol. The open interval of each symbol (its latest reply) is not
    listed; see :func:`top_spending_cards_dated_rates`.
    """
    return intervals.where(F.col("valid_to").isNotNull()).select(
        "symbol",
        "dollar",
        "valid_from",
        "valid_to",
        F.explode(F.sequence(F.to_date("valid_from"), F.to_date("valid_to"))).alias("day"),
    )


def dated_usd(tuples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Attach ``usd``: each tuple's amount at the rate in force at ``tx_date``.

    Closed intervals are matched through the (symbol, day) index; the open
    interval of each symbol (one row per symbol) by currency and a range
    test. Both lookups are broadcast after sizing them in one job; the two
    matches cannot both hold because a symbol's intervals do not overlap.
    """
    # One job sizes both lookups: index rows (days touched by closed
    # intervals) and open intervals (one per symbol).
    sizes = intervals.agg(
        F.sum(
            F.when(
                F.col("valid_to").isNotNull(),
                F.datediff(F.to_date("valid_to"), F.to_date("valid_from")) + 1,
            )
        ).alias("closed_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
    ).first()
    closed = broadcast_within(
        dated_rate_lookup(intervals), sizes["closed_rows"] or 0, max_rows=1_000_000
    ).select(
        F.col("symbol").alias("_c_symbol"),
        F.col("day").alias("_c_day"),
        F.col("valid_from").alias("_c_from"),
        F.col("valid_to").alias("_c_to"),
        F.col("dollar").alias("_c_dollar"),
    )
    open_ = broadcast_within(
        intervals.where(F.col("valid_to").isNull()).select(
            F.col("symbol").alias("_o_symbol"),
            F.col("valid_from").alias("_o_from"),
            F.col("dollar").alias("_o_dollar"),
        ),
        sizes["open_rows"] or 0,
    )
    day = F.to_date("tx_date")
    matched = tuples.join(
        closed,
        (F.col("transaction_currency") == F.col("_c_symbol"))
        & (day == F.col("_c_day"))
        & (F.col("tx_date") >= F.col("_c_from"))
        & (F.col("tx_date") < F.col("_c_to")),
        "left",
    ).join(
        open_,
        (F.col("transaction_currency") == F.col("_o_symbol"))
        & (F.col("tx_date") >= F.col("_o_from")),
        "left",
    )
    dollar = F.coalesce("_c_dollar", "_o_dollar")
    return matched.select(*tuples.columns, usd_value("transaction_amount", dollar).alias("usd"))


def top_spending_cards_dated_rates(
    txs: DataFrame, intervals: DataFrame, k: int = 10
) -> DataFrame:
    """Top ``k`` cards converting each transaction at the rate in force then.

    A transaction uses the latest reply fetched at or before ``tx_date`` that
    holds a usable value for its currency (see :func:`dated_usd`); no
    transaction is paired with more than the intervals of its own day.
    """
    converted = dated_usd(completed_tuples(txs, DATED_SPEND_TUPLE), intervals)
    return (
        converted.groupBy("card_id")
        .agg(F.sum("usd").alias("total_spent"))
        .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("card_id"))
        .limit(k)
    )


def unrated_currency_spend(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed spend that drops out of the USD reports: currency NULL or
    without a usable rate in the latest reply."""
    usable = checked_broadcast(
        usable_rates(rates).select(F.col("symbol").alias("transaction_currency"))
    )
    return (
        completed_tuples(txs)
        .join(usable, "transaction_currency", "left_anti")
        .groupBy("transaction_currency")
        .agg(
            F.count(F.lit(1)).alias("n_tuples"),
            F.count_distinct("card_id").alias("n_cards"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the operators above with it.

RATES_CTE = """
latest AS (SELECT * FROM rate_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
rates AS (
    SELECT e.key AS symbol, e.value AS dollar FROM (
        SELECT unnest(map_entries(json_transform(body, '{"rates": "MAP(VARCHAR, DOUBLE)"}').rates)) AS e
        FROM latest)
)
"""

_TUPLES_CTE = """
tuples AS (
    SELECT DISTINCT id, card_id, transaction_amount, transaction_currency, status
    FROM card_transactions WHERE status = 'completed'
),
converted AS (
    SELECT t.*, r.dollar, t.transaction_amount / nullif(r.dollar, 0) AS usd
    FROM tuples t LEFT JOIN rates r ON r.symbol = t.transaction_currency
)
"""

CARD_SPEND_TOTALS_SQL = f"""
WITH {RATES_CTE}, {_TUPLES_CTE}
SELECT card_id, sum(usd) AS total_spent, count(*) AS n_transactions FROM converted GROUP BY card_id
"""

TOP_SPENDING_CARDS_SQL = f"""
WITH {RATES_CTE}, {_TUPLES_CTE}
SELECT card_id, sum(usd) AS total_spent FROM converted GROUP BY card_id
ORDER BY total_spent DESC NULLS LAST, card_id ASC NULLS FIRST LIMIT 10
"""

CARD_SPEND_RANK_SQL = f"""
WITH {RATES_CTE}, {_TUPLES_CTE},
totals AS (
    SELECT card_id, sum(usd) AS total_spent FROM converted
    WHERE card_id IS NOT NULL GROUP BY card_id HAVING sum(usd) IS NOT NULL
), ranked AS (
    SELECT card_id, total_spent, rank() OVER (ORDER BY round(total_spent, 4) DESC) AS r,
           count(*) OVER () AS m
    FROM totals
)
SELECT card_id, total_spent, CAST(r AS INTEGER) AS spend_rank,
       CASE WHEN m <= 1 THEN 0.0 ELSE (r - 1) / (m - 1) END AS pct_rank
FROM ranked
"""

MERCHANT_SPEND_USD_SQL = f"""
WITH {RATES_CTE},
tuples AS (
    SELECT DISTINCT id, merchant_name, transaction_amount, transaction_currency, status
    FROM card_transactions WHERE status = 'completed'
)
SELECT merchant_name, count(DISTINCT id) AS n_transactions,
       sum(t.transaction_amount / nullif(r.dollar, 0)) AS total_usd
FROM tuples t LEFT JOIN rates r ON r.symbol = t.transaction_currency
GROUP BY merchant_name
"""

SPEND_BY_CURRENCY_SQL = f"""
WITH {RATES_CTE}, {_TUPLES_CTE}
SELECT transaction_currency, count(*) AS n, sum(transaction_amount) AS total_amount,
       max(dollar) AS rate, sum(usd) AS total_usd
FROM converted GROUP BY transaction_currency
"""

_DATED_TUPLES_CTE = """
dated AS (
    SELECT DISTINCT id, card_id, tx_date, transaction_amount, transaction_currency, status
    FROM card_transactions
    WHERE status = 'completed' AND card_id IS NOT NULL AND tx_date IS NOT NULL
),
dated_usd AS (
    SELECT d.*, d.transaction_amount / nullif(r.dollar, 0) AS usd
    FROM dated d LEFT JOIN rates r ON r.symbol = d.transaction_currency
)
"""

CARD_MONTHLY_SPEND_SQL = f"""
WITH {RATES_CTE}, {_DATED_TUPLES_CTE}
SELECT card_id, CAST(date_trunc('month', tx_date) AS DATE) AS month,
       count(*) AS n_transactions, sum(usd) AS total_usd
FROM dated_usd GROUP BY 1, 2
"""

ROLLING_30D_CARD_SPEND_SQL = f"""
WITH {RATES_CTE}, {_DATED_TUPLES_CTE},
daily AS (
    SELECT card_id, CAST(tx_date AS DATE) AS day, coalesce(sum(usd), 0.0) AS day_usd
    FROM dated_usd GROUP BY 1, 2
)
SELECT card_id, day, day_usd,
       sum(day_usd) OVER (PARTITION BY card_id ORDER BY day
                          RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rolling_30d_usd
FROM daily
"""

TOP_SPENDING_CARDS_DATED_RATES_SQL = """
WITH entries AS (
    SELECT snapshot_id, fetched_at,
           unnest(map_entries(json_transform(body, '{"rates": "MAP(VARCHAR, DOUBLE)"}').rates)) AS e
    FROM rate_snapshots
), usable AS (
    SELECT e.key AS symbol, fetched_at, arg_max(e.value, snapshot_id) AS dollar
    FROM entries WHERE e.value IS NOT NULL AND e.value <> 0
    GROUP BY 1, 2
), tuples AS (
    SELECT DISTINCT id, card_id, tx_date, transaction_amount, transaction_currency, status
    FROM card_transactions WHERE status = 'completed'
)
SELECT t.card_id, sum(t.transaction_amount / u.dollar) AS total_spent
FROM tuples t ASOF LEFT JOIN usable u
    ON t.transaction_currency = u.symbol AND t.tx_date >= u.fetched_at
GROUP BY t.card_id
ORDER BY total_spent DESC NULLS LAST, card_id ASC NULLS FIRST LIMIT 10
"""

UNRATED_CURRENCY_SPEND_SQL = f"""
WITH {RATES_CTE},
tuples AS (
    SELECT DISTINCT id, card_id, transaction_amount, transaction_currency, status
    FROM card_transactions WHERE status = 'completed'
)
SELECT transaction_currency, count(*) AS n_tuples, count(DISTINCT card_id) AS n_cards,
       sum(transaction_amount) AS total_amount
FROM tuples t
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.symbol = t.transaction_currency
                  AND r.dollar IS NOT NULL AND r.dollar <> 0)
GROUP BY transaction_currency
"""
