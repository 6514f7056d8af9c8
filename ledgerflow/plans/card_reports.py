"""Runnable card jobs: each reads the tables of ``folder`` and returns a report.

Every job takes ``(spark, folder)`` where ``folder`` holds one Parquet file
per table (``card.parquet``, ``card_transactions.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cancellation as K
from ledgerflow.operators import card_history as H
from ledgerflow.operators import cards as C
from ledgerflow.operators import merchants as M
from ledgerflow.operators import quality as Q
from ledgerflow.operators import shipping as S
from ledgerflow.operators import spending as P
from ledgerflow.plans.incremental import append_new_replies
from ledgerflow.plans.status_log import append_status_changes, compact_status_log
from ledgerflow.session import ensure_checkpoint_dir, new_work_dir
from ledgerflow.sources import rates as R
from ledgerflow.sources.tables import card_tables, read_table

MILESTONES_VIEW = "card_milestones"
RATES_VIEW = "usd_rates"


def _txs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_snapshots")


def build_milestones(spark: SparkSession, folder: str) -> DataFrame:
    t = card_tables(spark, folder)
    return C.card_milestones(
        t["card"], t["card_instance"], t["card_instance_shipping"], t["card_transactions"]
    )


def card_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Order, issue, activation and first-use dates of every card.

    Also registers the result as the view ``card_milestones``, which the
    reports built on it read.
    """
    ms = build_milestones(spark, folder)
    ms.createOrReplaceTempView(MILESTONES_VIEW)
    return ms


def _milestones_view(spark: SparkSession, folder: str) -> DataFrame:
    card_milestones(spark, folder)
    return spark.table(MILESTONES_VIEW)


def slow_adoption_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards activated more than 3 days and first used more than 10 days after issue."""
    return C.slow_adoption_cards(_milestones_view(spark, folder))


def canceled_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose latest instance is deactivated, with its days active."""
    return C.canceled_cards(read_table(spark, folder, "card_instance"))


def merchant_tx_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per merchant and status."""
    return M.merchant_tx_counts(_txs(spark, folder))


def merchant_tx_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per merchant, whatever their status."""
    return M.merchant_tx_totals(_txs(spark, folder))


def usd_rates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol and units per USD of the latest reply; registered as ``usd_rates``."""
    rates = R.usd_rates_latest(_snapshots(spark, folder))
    rates.createOrReplaceTempView(RATES_VIEW)
    return rates


def _rates_view(spark: SparkSession, folder: str) -> DataFrame:
    usd_rates_latest(spark, folder)
    return spark.table(RATES_VIEW)


def top_spending_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cards with the highest completed spend in USD at the latest rates."""
    return P.top_spending_cards(_txs(spark, folder), _rates_view(spark, folder))


def report_preview(spark: SparkSession, folder: str, report: str = "merchant_tx_counts", n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a named report, as a batch run prints them."""
    return REPORTS[report](spark, folder).limit(n)


def card_report_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch run: build the five card reports and store them.

    Milestones feed two reports, so they are written once and both read the
    stored table (which also cuts the lineage). Reports go to ``out_dir``
    (default: a fresh folder under the shared checkpoint root) as Parquet.
    Returns one row per stored report with its row count, read back from
    storage.
    """
    out = out_dir or new_work_dir(spark, "card_report_run")
    t = card_tables(spark, folder)
    rates = R.usd_rates_latest(_snapshots(spark, folder))
    rates.write.parquet(f"{out}/usd_rates")
    rates = spark.read.parquet(f"{out}/usd_rates")
    C.card_milestones(
        t["card"], t["card_instance"], t["card_instance_shipping"], t["card_transactions"]
    ).write.parquet(f"{out}/card_milestones")
    ms = spark.read.parquet(f"{out}/card_milestones")
    reports = {
        "slow_adoption_cards": C.slow_adoption_cards(ms),
        "canceled_cards": C.canceled_cards(t["card_instance"]),
        "merchant_tx_counts": M.merchant_tx_counts(t["card_transactions"]),
        "top_spending_cards": P.top_spending_cards(t["card_transactions"], rates),
    }
    for name, df in reports.items():
        df.write.parquet(f"{out}/{name}")
    stored = ["card_milestones", *reports]
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("report"), "n_rows")
        for name in stored
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.withColumn("path", F.concat(F.lit(out + "/"), F.col("report")))


# --- reports built on the milestones -------------------------------------------------

def dormant_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards never activated, and cards activated but never used."""
    return C.dormant_cards(_milestones_view(spark, folder))


def card_lifecycle_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: cards ordered, issued, activated and used."""
    return C.card_lifecycle_cohorts(_milestones_view(spark, folder))


def adoption_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of days from issue to activation and to first use."""
    return C.adoption_delay_quantiles(_milestones_view(spark, folder))


def cards_used_before_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose first transaction predates their first activation."""
    return C.cards_used_before_activation(_milestones_view(spark, folder), _txs(spark, folder))


# --- instance and shipping reports ------------------------------------------------------

def card_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Per card: instances, replacements, first and latest instance."""
    return C.card_replacements(read_table(spark, folder, "card_instance"))


def deactivation_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deactivated instances per reason, latest versus earlier instance."""
    return C.deactivation_reason_counts(read_table(spark, folder, "card_instance"))


def canceled_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Cards where card status and the latest-instance rule disagree."""
    return C.canceled_status_mismatch(
        read_table(spark, folder, "card"), read_table(spark, folder, "card_instance")
    )


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """First shipment, lead days and first delivery per shipped instance."""
    return S.shipping_lead_times(
        read_table(spark, folder, "card_instance"),
        read_table(spark, folder, "card_instance_shipping"),
    )


def shipping_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Instances and cards that ever reached each shipping status."""
    return S.shipping_status_funnel(
        read_table(spark, folder, "card_instance"),
        read_table(spark, folder, "card_instance_shipping"),
    )


def latest_shipping_status(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent shipping status of every instance with events."""
    return S.latest_shipping_status(read_table(spark, folder, "card_instance_shipping"))


# --- merchant reports ---------------------------------------------------------------------

def merchant_decline_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each merchant's transactions that were declined."""
    return M.merchant_decline_rates(_txs(spark, folder))


def merchant_daily_tx_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per merchant and day."""
    return M.merchant_daily_tx_counts(_txs(spark, folder))


def merchant_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, distinct transaction counts per status side by side."""
    return M.merchant_status_pivot(_txs(spark, folder))


def merchant_tx_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (merchant, status), per merchant and overall."""
    return M.merchant_tx_counts_rollup(_txs(spark, folder))


def merchant_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant spellings that differ only in case or white space."""
    return M.merchant_name_variants(_txs(spark, folder))


def merchant_distinct_cards_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards per merchant."""
    return M.merchant_distinct_cards_approx(_txs(spark, folder))


def merchant_reach_28d(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Approximate number of different cards at each merchant over the trailing 28 days.

    Stores one summary per merchant and day as ``card_sketches`` under ``out_dir``;
    :func:`ledgerflow.operators.merchants.cards_within` answers any other range of days
    from it without the transactions.
    """
    out = out_dir or new_work_dir(spark, "merchant_reach")
    M.daily_card_sketches(_txs(spark, folder)).write.parquet(f"{out}/card_sketches")
    return M.trailing_reach(spark.read.parquet(f"{out}/card_sketches"), 28)


def card_status_log_compaction(
    spark: SparkSession, folder: str, cutoff: str = "2020-01-01 00:00:00", store: str | None = None
) -> DataFrame:
    """Load the card status log into a store, compact it up to ``cutoff`` and return
    what readers of the store see from then on."""
    root = store or new_work_dir(spark, "status_log")
    append_status_changes(spark, root, 0, read_table(spark, folder, "card_status_changes"))
    return compact_status_log(spark, root, cutoff)


def merchant_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants with at least 1% of all distinct transactions."""
    return M.merchant_heavy_hitters(_txs(spark, folder))


# --- spending reports ---------------------------------------------------------------------

def card_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Completed USD spend of every card at the latest rates."""
    return P.card_spend_totals(_txs(spark, folder), _rates_view(spark, folder))


def card_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every card ranked by completed USD spend, with its percentile."""
    return P.card_spend_rank(_txs(spark, folder), _rates_view(spark, folder))


def merchant_spend_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Completed USD spend and transaction count per merchant."""
    return P.merchant_spend_usd(_txs(spark, folder), _rates_view(spark, folder))


def spend_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Completed spend per currency, in that currency and in USD."""
    return P.spend_by_currency(_txs(spark, folder), _rates_view(spark, folder))


def card_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Completed USD spend per card and month."""
    return P.card_monthly_spend(_txs(spark, folder), _rates_view(spark, folder))


def rolling_30d_card_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and day: the day's USD spend and the trailing 30-day total."""
    return P.rolling_30d_card_spend(_txs(spark, folder), _rates_view(spark, folder))


def top_spending_cards_dated_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cards converting each transaction at the rate in force then."""
    return P.top_spending_cards_dated_rates(
        _txs(spark, folder), R.rate_intervals(_snapshots(spark, folder))
    )


def unrated_currency_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Completed spend whose currency has no usable latest rate."""
    return P.unrated_currency_spend(_txs(spark, folder), _rates_view(spark, folder))


def usd_rates_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every reply flattened to dated (symbol, units per USD) rows, stored in
    ``table`` (default: a fresh folder under the shared checkpoint root).

    Run again over the same table, it appends only replies not stored yet.
    """
    table = table or f"{new_work_dir(spark, 'usd_rates_history')}/history"
    return append_new_replies(spark, table, _snapshots(spark, folder))


# --- card histories -------------------------------------------------------------------

def settled_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every transaction."""
    return H.settled_transactions(_txs(spark, folder))


def card_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that went through although no copy of the card was usable."""
    return H.card_usage_audit(
        _txs(spark, folder), read_table(spark, folder, "card_instance"), read_table(spark, folder, "card_status_changes")
    )


def lost_card_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Completed USD spend on cards between their loss and their replacement."""
    return H.lost_card_spend(
        read_table(spark, folder, "card_instance"), _txs(spark, folder), _rates_view(spark, folder)
    )


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants where cards reported stolen soon after were used, with the lift."""
    return H.common_purchase_points(read_table(spark, folder, "card_instance"), _txs(spark, folder))


def card_states_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cards in each state at the end of every month."""
    return H.card_states_by_month(
        read_table(spark, folder, "card_instance"), read_table(spark, folder, "card_status_changes")
    )


# --- transaction quality ------------------------------------------------------------------

def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per card: transactions, completed ones, merchants, first and last dates."""
    return Q.card_activity_summary(_txs(spark, folder))


def status_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids show each combination of statuses."""
    return Q.status_combinations(_txs(spark, folder))


def weekly_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cards with a completed transaction per ISO week."""
    return Q.weekly_active_cards(_txs(spark, folder))


def conflicting_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose rows disagree on card, merchant, amount or currency."""
    return Q.conflicting_transaction_ids(_txs(spark, folder))


def duplicate_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows with their copy counts."""
    return Q.duplicate_transaction_rows(_txs(spark, folder))


def transaction_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split transactions into a clean table and a quarantine table.

    Both are written under ``out_dir`` (default: a fresh folder under the
    shared checkpoint root); the stored quarantine table is returned.
    """
    out = out_dir or new_work_dir(spark, "transaction_validation")
    checked = Q.validate_transactions(
        _txs(spark, folder), read_table(spark, folder, "card"), _rates_view(spark, folder)
    )
    # Written once, read twice: the check runs a single time.
    checked.write.parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/clean")
    stored.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def card_instance_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Card instances whose dates or deactivation fields contradict each other."""
    return Q.validate_card_instances(
        read_table(spark, folder, "card_instance"), read_table(spark, folder, "card")
    )


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Card ids used by transactions that have no card."""
    return Q.orphan_transactions(_txs(spark, folder), read_table(spark, folder, "card"))


def orphan_shipping_events(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping events naming an instance that does not exist."""
    return Q.orphan_shipping_events(
        read_table(spark, folder, "card_instance_shipping"),
        read_table(spark, folder, "card_instance"),
    )


def usd_rate_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of every symbol's rate across all replies."""
    return Q.usd_rate_day_changes(_snapshots(spark, folder))


def rate_snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Replies with missing, null or zero rates."""
    return Q.rate_snapshot_validation(_snapshots(spark, folder))


REPORTS = {
    "card_milestones": card_milestones,
    "slow_adoption_cards": slow_adoption_cards,
    "canceled_cards": canceled_cards,
    "merchant_tx_counts": merchant_tx_counts,
    "top_spending_cards": top_spending_cards,
}


def card_cancellation_model(spark: SparkSession, folder: str, horizon_days: int = 90) -> DataFrame:
    """Active cards scored by their learned probability of being canceled
    within ``horizon_days``, most at risk first.

    Trains on the cards active ``horizon_days`` before the end of the data
    (see :mod:`ledgerflow.operators.cancellation`); both feature sets are
    checkpointed to the shared folder, since training reads them repeatedly.
    """
    ensure_checkpoint_dir(spark)
    t = card_tables(spark, folder)
    rates = _rates_view(spark, folder)
    training = K.training_set(
        t["card"], t["card_instance"], t["card_transactions"], rates, horizon_days
    ).checkpoint()
    model, _ = K.train_cancellation_model(training)
    scoring = K.scoring_set(t["card"], t["card_instance"], t["card_transactions"], rates).checkpoint()
    base_rate = training.agg(F.coalesce(F.avg("label"), F.lit(0.0))).scalar()
    return K.score_active_cards(model, scoring, base_rate).orderBy(F.desc("cancel_probability"), "card_id")
