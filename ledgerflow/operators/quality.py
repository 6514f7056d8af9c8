"""Data-quality reports over the card tables and exchange-rate replies.

The exports are dirty: repeated rows, ids whose rows disagree, rows naming
cards or instances that do not exist, contradictory dates, and replies with
missing or zero rates. These jobs find and quarantine such rows so that the
reports stay explainable. Each check aggregates per key before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import week_start
from ledgerflow.operators.keys import checked_broadcast
from ledgerflow.schemas import RATE_BODY
from ledgerflow.sources.rates import usable_rates, usd_rates_history, usd_rates_latest

TX_COLUMNS = (
    "id", "card_id", "tx_date", "merchant_name", "status",
    "transaction_amount", "transaction_currency",
)
VALID_STATUSES = ("completed", "pending", "declined", "refunded")


def card_activity_summary(txs: DataFrame) -> DataFrame:
    """Per card: distinct transactions, completed ones, merchants, first and
    last transaction time."""
    per_id = (
        txs.where(F.col("card_id").isNotNull())
        .groupBy("card_id", "id")
        .agg(
            F.max(F.col("status") == "completed").alias("_done"),
            F.min("tx_date").alias("_first"),
            F.max("tx_date").alias("_last"),
        )
    )
    merchants = (
        txs.where(F.col("card_id").isNotNull() & F.col("merchant_name").isNotNull())
        .select("card_id", "merchant_name").distinct()
        .groupBy("card_id").agg(F.count(F.lit(1)).alias("n_merchants"))
    )
    return (
        per_id.groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.count_if(F.coalesce("_done", F.lit(False))).alias("n_completed"),
            F.min("_first").alias("first_tx"),
            F.max("_last").alias("last_tx"),
        )
        .join(merchants, "card_id", "left")
        .select(
            "card_id", "n_ids", "n_completed",
            F.coalesce("n_merchants", F.lit(0)).alias("n_merchants"),
            "first_tx", "last_tx",
        )
    )


def status_combinations(txs: DataFrame) -> DataFrame:
    """How many ids show each set of statuses, e.g. ``completed|pending``."""
    per_id = txs.groupBy("id").agg(
        F.concat_ws("|", F.array_sort(F.collect_set("status"))).alias("statuses"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per_id.groupBy("statuses").agg(
        F.count(F.lit(1)).alias("n_ids"), F.sum("_rows").alias("n_rows")
    )


def weekly_active_cards(txs: DataFrame) -> DataFrame:
    """Distinct cards and transactions with a completed row, per ISO week."""
    rows = txs.where(
        (F.col("status") == "completed")
        & F.col("card_id").isNotNull()
        & F.col("tx_date").isNotNull()
    ).select(week_start("tx_date").alias("week_start"), "card_id", "id")
    return rows.groupBy("week_start").agg(
        F.count_distinct("card_id").alias("n_cards"),
        F.count_distinct("id").alias("n_ids"),
    )


def conflicting_transaction_ids(txs: DataFrame) -> DataFrame:
    """Ids whose rows disagree on card, merchant, amount or currency.

    Rows are first reduced to one per (id, variant) and per (id, status);
    both per-id counts are then plain aggregations, so even an id with very
    many rows never has its rows or variants gathered into one list.
    """
    variant = ["id", "card_id", "merchant_name", "transaction_amount", "transaction_currency"]
    per_id = (
        txs.groupBy(*variant)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("id")
        .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
        .where("n_variants > 1")
    )
    statuses = (
        txs.where(F.col("status").isNotNull())
        .select("id", "status").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("n_statuses"))
    )
    return per_id.join(statuses, "id", "left").select(
        "id", "n_rows", "n_variants", F.coalesce("n_statuses", F.lit(0)).alias("n_statuses")
    )


def duplicate_transaction_rows(txs: DataFrame) -> DataFrame:
    """Rows that occur more than once (all seven columns equal, NULL = NULL)."""
    return (
        txs.groupBy(*TX_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where("n_copies > 1")
    )


def validate_transactions(txs: DataFrame, cards: DataFrame, rates: DataFrame) -> DataFrame:
    """Every transaction row with ``reason``: its first failed check, or NULL.

    Checks in order: ``null_card``, ``unknown_card``, ``null_date``,
    ``null_amount``, ``bad_status``, ``no_rate``. Unknown cards are found on
    the distinct card ids first (a partial aggregation, anti-joined with the
    cards); that set is normally small and is broadcast after counting, so
    the transactions are flagged without being shuffled. Beyond the bound the
    flag is a shuffle join, where adaptive execution splits a hot card.
    """
    orphan_ids = (
        txs.where(F.col("card_id").isNotNull()).select("card_id").distinct()
        .join(cards.select(F.col("id").alias("card_id")), "card_id", "left_anti")
        .select("card_id", F.lit(True).alias("_unknown"))
    )
    usable = checked_broadcast(
        usable_rates(rates).select(
            F.col("symbol").alias("transaction_currency"), F.lit(True).alias("_rated")
        )
    )
    joined = (
        txs.join(checked_broadcast(orphan_ids, max_rows=1_000_000), "card_id", "left")
        .join(usable, "transaction_currency", "left")
    )
    reason = (
        F.when(F.col("card_id").isNull(), "null_card")
        .when(F.col("_unknown").isNotNull(), "unknown_card")
        .when(F.col("tx_date").isNull(), "null_date")
        .when(F.col("transaction_amount").isNull(), "null_amount")
        .when(~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("_rated").isNull(), "no_rate")
    )
    return joined.select(*TX_COLUMNS, reason.alias("reason"))


def validate_card_instances(instances: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per (instance, failed rule); instances failing nothing are absent."""
    known = cards.select(F.col("id").alias("card_id"), F.lit(True).alias("_known"))
    c, a, d = F.col("creation_date"), F.col("activation_date"), F.col("deactivation_date")
    reason_set = F.col("deactivation_reason").isNotNull()
    rules = [
        ("unknown_card", F.col("_known").isNull()),
        ("activation_before_creation", a < c),
        ("deactivation_before_creation", d < c),
        ("deactivation_before_activation", d < a),
        ("reason_without_date", reason_set & d.isNull()),
        ("date_without_reason", ~reason_set & d.isNotNull()),
    ]
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )
    return (
        instances.join(known, "card_id", "left")
        .select("id", "card_id", F.explode(failed).alias("rule"))
    )


def orphan_transactions(txs: DataFrame, cards: DataFrame) -> DataFrame:
    """Card ids used by transactions that have no card row."""
    per_card = (
        txs.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )
    return per_card.join(cards.select(F.col("id").alias("card_id")), "card_id", "left_anti")


def orphan_shipping_events(shipping: DataFrame, instances: DataFrame) -> DataFrame:
    """Shipping events naming an instance that does not exist."""
    per_instance = shipping.groupBy("card_instance_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == "shipped").alias("n_shipped"),
    )
    return per_instance.join(
        instances.select(F.col("id").alias("card_instance_id")), "card_instance_id", "left_anti"
    )


def rate_snapshot_validation(snapshots: DataFrame) -> DataFrame:
    """Replies with a missing expected symbol, a null value or a zero value.

    Expected symbols are the keys of the latest reply, gathered into one
    array by a scalar subquery (one reply's keys). Missing symbols are found
    with ``array_except`` on each reply's own key list, so no reply is paired
    row by row with the symbol table.
    """
    body = F.from_json("body", RATE_BODY)
    expected = usd_rates_latest(snapshots).agg(F.collect_set("symbol")).scalar()
    replies = snapshots.select("snapshot_id", "fetched_at", body.rates.alias("rates"))
    missing = replies.select(
        "snapshot_id", "fetched_at",
        F.explode(
            F.array_except(expected, F.coalesce(F.map_keys("rates"), F.array().cast("array<string>")))
        ).alias("symbol"),
    ).withColumn("problem", F.lit("missing_symbol"))
    values = replies.select("snapshot_id", "fetched_at", F.explode("rates").alias("symbol", "dollar"))
    bad_values = values.select(
        "snapshot_id", "fetched_at", "symbol",
        F.when(F.col("dollar").isNull(), "null_value")
        .when(F.col("dollar") == 0, "zero_value")
        .alias("problem"),
    ).where(F.col("problem").isNotNull())
    return missing.unionByName(bad_values)


def usd_rate_day_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day change of every symbol's usable rate, to spot bad replies.

    One rate per symbol and reply date (a later reply of the same day wins,
    ties to the greater id); ``change`` is the rate over the previous dated
    rate of that symbol, minus 1. The window runs over one symbol's days.
    """
    hist = usable_rates(usd_rates_history(snapshots))
    per_day = hist.groupBy("symbol", "rate_date").agg(
        F.max_by("dollar", F.struct("fetched_at", "snapshot_id")).alias("dollar")
    )
    w = Window.partitionBy("symbol").orderBy("rate_date")
    return per_day.select(
        "symbol", "rate_date", "dollar",
        F.lag("rate_date").over(w).alias("prev_date"),
        F.lag("dollar").over(w).alias("prev_dollar"),
    ).withColumn("change", F.col("dollar") / F.col("prev_dollar") - 1)


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the operators above with it.

CARD_ACTIVITY_SUMMARY_SQL = """
SELECT card_id, count(DISTINCT id) AS n_ids,
       count(DISTINCT id) FILTER (WHERE status = 'completed') AS n_completed,
       count(DISTINCT merchant_name) AS n_merchants,
       min(tx_date) AS first_tx, max(tx_date) AS last_tx
FROM card_transactions WHERE card_id IS NOT NULL GROUP BY card_id
"""

STATUS_COMBINATIONS_SQL = """
SELECT statuses, count(*) AS n_ids, sum(n) AS n_rows FROM (
    SELECT id, array_to_string(list_sort(list_distinct(list(status))), '|') AS statuses, count(*) AS n
    FROM card_transactions GROUP BY id)
GROUP BY statuses
"""

WEEKLY_ACTIVE_CARDS_SQL = """
SELECT CAST(date_trunc('week', tx_date) AS DATE) AS week_start,
       count(DISTINCT card_id) AS n_cards, count(DISTINCT id) AS n_ids
FROM card_transactions
WHERE status = 'completed' AND card_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY 1
"""

CONFLICTING_TRANSACTION_IDS_SQL = """
WITH variants AS (
    SELECT id, card_id, merchant_name, transaction_amount, transaction_currency, count(*) AS c
    FROM card_transactions GROUP BY ALL
), statuses AS (
    SELECT id, count(DISTINCT status) AS n_statuses FROM card_transactions GROUP BY id
)
SELECT v.id, sum(v.c) AS n_rows, count(*) AS n_variants, s.n_statuses
FROM variants v JOIN statuses s USING (id)
GROUP BY v.id, s.n_statuses HAVING count(*) > 1
"""

DUPLICATE_TRANSACTION_ROWS_SQL = """
SELECT id, card_id, tx_date, merchant_name, status, transaction_amount, transaction_currency,
       count(*) AS n_copies
FROM card_transactions GROUP BY ALL HAVING count(*) > 1
"""

TRANSACTION_VALIDATION_SQL = """
WITH latest AS (SELECT * FROM rate_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
rates AS (
    SELECT e.key AS symbol FROM (
        SELECT unnest(map_entries(json_transform(body, '{"rates": "MAP(VARCHAR, DOUBLE)"}').rates)) AS e
        FROM latest)
    WHERE e.value IS NOT NULL AND e.value <> 0
), checked AS (
    SELECT t.*, CASE
        WHEN t.card_id IS NULL THEN 'null_card'
        WHEN NOT EXISTS (SELECT 1 FROM card c WHERE c.id = t.card_id) THEN 'unknown_card'
        WHEN t.tx_date IS NULL THEN 'null_date'
        WHEN t.transaction_amount IS NULL THEN 'null_amount'
        WHEN t.status IS NULL OR t.status NOT IN ('completed', 'pending', 'declined', 'refunded')
            THEN 'bad_status'
        WHEN NOT EXISTS (SELECT 1 FROM rates r WHERE r.symbol = t.transaction_currency) THEN 'no_rate'
    END AS reason
    FROM card_transactions t
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

CARD_INSTANCE_VALIDATION_SQL = """
SELECT id, card_id, 'unknown_card' AS rule FROM card_instance i
    WHERE NOT EXISTS (SELECT 1 FROM card c WHERE c.id = i.card_id)
UNION ALL SELECT id, card_id, 'activation_before_creation' FROM card_instance
    WHERE activation_date < creation_date
UNION ALL SELECT id, card_id, 'deactivation_before_creation' FROM card_instance
    WHERE deactivation_date < creation_date
UNION ALL SELECT id, card_id, 'deactivation_before_activation' FROM card_instance
    WHERE deactivation_date < activation_date
UNION ALL SELECT id, card_id, 'reason_without_date' FROM card_instance
    WHERE deactivation_reason IS NOT NULL AND deactivation_date IS NULL
UNION ALL SELECT id, card_id, 'date_without_reason' FROM card_instance
    WHERE deactivation_reason IS NULL AND deactivation_date IS NOT NULL
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT card_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM card_transactions t
WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card c WHERE c.id = t.card_id)
GROUP BY card_id
"""

ORPHAN_SHIPPING_EVENTS_SQL = """
SELECT card_instance_id, count(*) AS n_rows, count(*) FILTER (WHERE status = 'shipped') AS n_shipped
FROM card_instance_shipping s
WHERE NOT EXISTS (SELECT 1 FROM card_instance i WHERE i.id = s.card_instance_id)
GROUP BY card_instance_id
"""

RATE_SNAPSHOT_VALIDATION_SQL = """
WITH entries AS (
    SELECT snapshot_id, fetched_at,
           unnest(map_entries(json_transform(body, '{"rates": "MAP(VARCHAR, DOUBLE)"}').rates)) AS e
    FROM rate_snapshots
), latest AS (
    SELECT snapshot_id FROM rate_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
), expected AS (
    SELECT DISTINCT e.key AS symbol FROM entries WHERE snapshot_id = (SELECT snapshot_id FROM latest)
)
SELECT s.snapshot_id, s.fetched_at, x.symbol, 'missing_symbol' AS problem
FROM rate_snapshots s, expected x
WHERE NOT EXISTS (SELECT 1 FROM entries en WHERE en.snapshot_id = s.snapshot_id AND en.e.key = x.symbol)
UNION ALL
SELECT snapshot_id, fetched_at, e.key, CASE WHEN e.value IS NULL THEN 'null_value' ELSE 'zero_value' END
FROM entries WHERE e.value IS NULL OR e.value = 0
"""

USD_RATE_DAY_CHANGES_SQL = """
WITH entries AS (
    SELECT snapshot_id, fetched_at, CAST(json_extract_string(body, '$.date') AS DATE) AS rate_date,
           unnest(map_entries(json_transform(body, '{"rates": "MAP(VARCHAR, DOUBLE)"}').rates)) AS e
    FROM rate_snapshots
), per_day AS (
    SELECT e.key AS symbol, rate_date, arg_max(e.value, (fetched_at, snapshot_id)) AS dollar
    FROM entries WHERE e.value IS NOT NULL AND e.value <> 0
    GROUP BY 1, 2
)
SELECT symbol, rate_date, dollar,
       lag(rate_date) OVER (PARTITION BY symbol ORDER BY rate_date) AS prev_date,
       lag(dollar) OVER (PARTITION BY symbol ORDER BY rate_date) AS prev_dollar,
       dollar / lag(dollar) OVER (PARTITION BY symbol ORDER BY rate_date) - 1 AS change
FROM per_day
"""
