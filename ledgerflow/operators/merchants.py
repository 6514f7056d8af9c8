"""Transaction counts per merchant, status and day.

The export holds one row per transaction *state* (a pending row, then its
final row) and exact repeats, so counts are of distinct transaction ids.
Strings are compared exactly: ``'Completed'`` and ``'completed'`` are
different statuses, and ``'Acme '`` is another merchant than ``'Acme'``.

One merchant can hold a large share of all rows. Every count here is a
two-level aggregation — first keyed by ``(merchant, ..., id)``, which spreads
a hot merchant over many tasks, then by merchant with partial aggregation —
so no task receives all rows of one merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


STATUSES = ("completed", "pending", "declined", "refunded")
# Size of the card summaries: 2**15 registers keep the standard error near 0.6%, so an
# estimate that is 5% off is practically ruled out. Summaries of few cards are small.
SKETCH_BITS = 15


def distinct_triples(txs: DataFrame) -> DataFrame:
    """Distinct ``(id, merchant_name, status)``: each state of a transaction once."""
    return txs.select("id", "merchant_name", "status").distinct()


def merchant_tx_counts(txs: DataFrame) -> DataFrame:
    """Distinct transactions per merchant and status, largest first."""
    return (
        distinct_triples(txs)
        .groupBy("merchant_name", "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("merchant_name"), F.asc_nulls_first("status"))
    )


def merchant_tx_totals(txs: DataFrame) -> DataFrame:
    """Distinct transaction ids per merchant whatever their status."""
    return (
        txs.select("merchant_name", "id").distinct()
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("merchant_name"))
    )


def merchant_decline_rates(txs: DataFrame) -> DataFrame:
    """Share of each merchant's distinct transactions that were declined."""
    per_id = txs.groupBy("merchant_name", "id").agg(
        F.max(F.col("status") == "declined").alias("declined")
    )
    return (
        per_id.groupBy("merchant_name")
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.count_if("declined").alias("n_declined"),
        )
        .withColumn("decline_rate", F.col("n_declined") / F.col("n_ids"))
    )


def merchant_daily_tx_counts(txs: DataFrame) -> DataFrame:
    """Distinct transactions per merchant and calendar day."""
    return (
        txs.where(F.col("tx_date").isNotNull())
        .select("merchant_name", F.to_date("tx_date").alias("day"), "id")
        .distinct()
        .groupBy("merchant_name", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def merchant_status_pivot(txs: DataFrame) -> DataFrame:
    """Per merchant, distinct transaction counts per status side by side.

    The known statuses are fixed columns (no extra job to discover pivot
    values); any other spelling is counted in ``n_other``.
    """
    aggs = [
        F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES
    ]
    other = ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    aggs.append(F.count_if(other).alias("n_other"))
    return distinct_triples(txs).groupBy("merchant_name").agg(*aggs)


def merchant_tx_counts_rollup(txs: DataFrame) -> DataFrame:
    """Distinct transactions per (merchant, status), per merchant and overall.

    ``level`` tells rolled-up rows apart from real NULL groups. Each id's merchants and
    statuses are put in order once: its first row counts overall, its first row of a
    merchant for that merchant. Only these counts are rolled up, not the transactions.
    """
    levels = {0: "merchant_status", 1: "merchant", 3: "all"}
    level = F.element_at(
        F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))]),
        F.grouping_id(),
    )
    before = F.lag(F.struct("merchant_name")).over(Window.partitionBy("id").orderBy("merchant_name", "status"))
    same_merchant = F.col("before.merchant_name").eqNullSafe(F.col("merchant_name"))
    first_of_id = F.col("id").isNotNull() & F.col("before").isNull()
    first_of_merchant = first_of_id | (F.col("before").isNotNull() & ~same_merchant & F.col("id").isNotNull())
    counts = (
        distinct_triples(txs).withColumn("before", before).groupBy("merchant_name", "status")
        .agg(F.count("id").alias("n_pair"), F.count_if(first_of_merchant).alias("n_merchant"), F.count_if(first_of_id).alias("n_all"))
    )
    n = F.when(F.grouping_id() == 0, F.sum("n_pair")).when(F.grouping_id() == 1, F.sum("n_merchant")).otherwise(F.sum("n_all"))
    return (
        counts.rollup("merchant_name", "status").agg(n.alias("n"), level.alias("level"))
        .select("level", "merchant_name", "status", "n")
    )


def canonical_merchant(name) -> F.Column:
    """Spelling-independent form of a merchant name.

    Leading and trailing white space removed, inner runs made one space, and
    each character lower-cased on its own; no other Unicode folding. Spark's
    ``lower`` follows the context rule that turns a word-final capital sigma
    into the final form, so capital sigma is mapped to small sigma first.
    """
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    spaced = F.regexp_replace(trimmed, r"\s+", " ")
    return F.lower(F.translate(spaced, "\u03a3", "\u03c3"))


def merchant_name_variants(txs: DataFrame) -> DataFrame:
    """Merchant spellings that differ only in case or white space.

    Rows are first reduced to one per exact spelling, so the grouping by
    canonical name only sees spellings, not transactions.
    """
    spellings = (
        txs.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("canonical_name", canonical_merchant(F.col("merchant_name")))
    )
    shared = (
        spellings.groupBy("canonical_name")
        .agg(F.count(F.lit(1)).alias("n_spellings"))
        .where("n_spellings >= 2")
    )
    return spellings.join(shared, "canonical_name").select(
        "canonical_name", "merchant_name", "n_spellings", "n_rows"
    )


def merchant_distinct_cards_approx(txs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per merchant (HyperLogLog++ sketches merged
    across tasks) with the exact row count."""
    return txs.groupBy("merchant_name").agg(
        F.approx_count_distinct("card_id", rsd).alias("n_cards_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def merchant_heavy_hitters(txs: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all distinct (id, merchant) pairs.

    Counts are exact, so every merchant at or above the share appears and
    none below it. The total is a scalar subquery over the per-merchant
    counts (partial sums, then one row).
    """
    pairs = txs.select("merchant_name", "id").distinct()
    counts = pairs.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n_approx"))
    total = counts.agg(F.sum("n_approx")).scalar()
    return counts.where(
        F.col("merchant_name").isNotNull() & (F.col("n_approx") >= total * share)
    ).select("merchant_name", "n_approx")


def daily_card_sketches(txs: DataFrame) -> DataFrame:
    """One summary of the cards seen at each merchant on each day.

    Summaries can be put together for any set of days; a card seen on several of them
    counts once.
    """
    known = txs.where("merchant_name IS NOT NULL AND card_id IS NOT NULL AND tx_date IS NOT NULL")
    return known.groupBy("merchant_name", F.to_date("tx_date").alias("day")).agg(
        F.hll_sketch_agg("card_id", F.lit(SKETCH_BITS)).alias("cards")
    )


def cards_within(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Approximate number of different cards per merchant from one day to another."""
    days = sketches.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.groupBy("merchant_name").agg(F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("n_cards_approx"))


def trailing_reach(sketches: DataFrame, n_days: int) -> DataFrame:
    """Approximate number of different cards at each merchant over the ``n_days`` that
    end with each of its days. A merchant has one row per day, however many payments."""
    trailing = Window.partitionBy("merchant_name").orderBy(F.unix_date("day")).rangeBetween(1 - n_days, 0)
    return sketches.select(
        "merchant_name", "day", F.hll_sketch_estimate(F.hll_union_agg("cards").over(trailing)).alias("n_cards_approx")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the operators above with it.

MERCHANT_TX_COUNTS_SQL = """
SELECT merchant_name, status, count(*) AS n
FROM (SELECT DISTINCT id, merchant_name, status FROM card_transactions)
GROUP BY merchant_name, status
ORDER BY n DESC, merchant_name ASC NULLS FIRST, status ASC NULLS FIRST
"""

MERCHANT_TX_TOTALS_SQL = """
SELECT merchant_name, count(DISTINCT id) AS n FROM card_transactions
GROUP BY merchant_name ORDER BY n DESC, merchant_name ASC NULLS FIRST
"""

MERCHANT_DECLINE_RATES_SQL = """
SELECT merchant_name, count(DISTINCT id) AS n_ids,
       count(DISTINCT id) FILTER (WHERE status = 'declined') AS n_declined,
       count(DISTINCT id) FILTER (WHERE status = 'declined') / count(DISTINCT id) AS decline_rate
FROM card_transactions GROUP BY merchant_name
"""

MERCHANT_DAILY_TX_COUNTS_SQL = """
SELECT merchant_name, CAST(tx_date AS DATE) AS day, count(DISTINCT id) AS n
FROM card_transactions WHERE tx_date IS NOT NULL GROUP BY 1, 2
"""

MERCHANT_STATUS_PIVOT_SQL = """
SELECT merchant_name,
       count(*) FILTER (WHERE status = 'completed') AS n_completed,
       count(*) FILTER (WHERE status = 'pending') AS n_pending,
       count(*) FILTER (WHERE status = 'declined') AS n_declined,
       count(*) FILTER (WHERE status = 'refunded') AS n_refunded,
       count(*) FILTER (WHERE status IS NULL
                        OR status NOT IN ('completed', 'pending', 'declined', 'refunded')) AS n_other
FROM (SELECT DISTINCT id, merchant_name, status FROM card_transactions)
GROUP BY merchant_name
"""

MERCHANT_TX_COUNTS_ROLLUP_SQL = """
SELECT 'merchant_status' AS level, merchant_name, status, count(DISTINCT id) AS n
FROM card_transactions GROUP BY merchant_name, status
UNION ALL
SELECT 'merchant', merchant_name, NULL, count(DISTINCT id) FROM card_transactions GROUP BY merchant_name
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT id) FROM card_transactions
"""

MERCHANT_NAME_VARIANTS_SQL = r"""
WITH spellings AS (
    SELECT merchant_name, count(*) AS n_rows,
           lower(regexp_replace(regexp_replace(merchant_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
               AS canonical_name
    FROM card_transactions WHERE merchant_name IS NOT NULL GROUP BY merchant_name
), shared AS (
    SELECT canonical_name, count(*) AS n_spellings FROM spellings
    GROUP BY canonical_name HAVING count(*) >= 2
)
SELECT s.canonical_name, s.merchant_name, h.n_spellings, s.n_rows
FROM spellings s JOIN shared h USING (canonical_name)
"""

MERCHANT_HEAVY_HITTERS_APPROX_SQL = """
WITH counts AS (
    SELECT merchant_name, count(DISTINCT id) AS n FROM card_transactions GROUP BY merchant_name
), total AS (SELECT sum(n) AS n FROM counts)
SELECT merchant_name, c.n AS n_approx FROM counts c, total t
WHERE merchant_name IS NOT NULL AND c.n >= 0.01 * t.n
"""
