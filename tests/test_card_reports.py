"""Card jobs against independently written DuckDB SQL over the same tables."""

import pytest

from table_access import duck
from helpers import assert_matches_sql
from ledgerflow.operators import card_history, cards, merchants, quality, shipping, spending
from ledgerflow.plans import card_reports as CR
from ledgerflow.sources import rates

CASES = [
    (CR.card_milestones, cards.CARD_MILESTONES_SQL),
    (CR.slow_adoption_cards, cards.SLOW_ADOPTION_CARDS_SQL),
    (CR.canceled_cards, cards.CANCELED_CARDS_SQL),
    (CR.card_replacements, cards.CARD_REPLACEMENTS_SQL),
    (CR.deactivation_reason_counts, cards.DEACTIVATION_REASON_COUNTS_SQL),
    (CR.dormant_cards, cards.DORMANT_CARDS_SQL),
    (CR.card_lifecycle_cohorts, cards.CARD_LIFECYCLE_COHORTS_SQL),
    (CR.cards_used_before_activation, cards.CARDS_USED_BEFORE_ACTIVATION_SQL),
    (CR.canceled_status_mismatch, cards.CANCELED_STATUS_MISMATCH_SQL),
    (CR.merchant_tx_counts, merchants.MERCHANT_TX_COUNTS_SQL),
    (CR.merchant_tx_totals, merchants.MERCHANT_TX_TOTALS_SQL),
    (CR.merchant_decline_rates, merchants.MERCHANT_DECLINE_RATES_SQL),
    (CR.merchant_daily_tx_counts, merchants.MERCHANT_DAILY_TX_COUNTS_SQL),
    (CR.merchant_status_pivot, merchants.MERCHANT_STATUS_PIVOT_SQL),
    (CR.merchant_tx_counts_rollup, merchants.MERCHANT_TX_COUNTS_ROLLUP_SQL),
    (CR.merchant_name_variants, merchants.MERCHANT_NAME_VARIANTS_SQL),
    (CR.merchant_heavy_hitters_approx, merchants.MERCHANT_HEAVY_HITTERS_APPROX_SQL),
    (CR.usd_rates_latest, rates.USD_RATES_LATEST_SQL),
    (CR.usd_rates_history, rates.USD_RATES_HISTORY_SQL),
    (CR.top_spending_cards, spending.TOP_SPENDING_CARDS_SQL),
    (CR.card_spend_totals, spending.CARD_SPEND_TOTALS_SQL),
    (CR.card_spend_rank, spending.CARD_SPEND_RANK_SQL),
    (CR.merchant_spend_usd, spending.MERCHANT_SPEND_USD_SQL),
    (CR.spend_by_currency, spending.SPEND_BY_CURRENCY_SQL),
    (CR.card_monthly_spend, spending.CARD_MONTHLY_SPEND_SQL),
    (CR.rolling_30d_card_spend, spending.ROLLING_30D_CARD_SPEND_SQL),
    (CR.top_spending_cards_dated_rates, spending.TOP_SPENDING_CARDS_DATED_RATES_SQL),
    (CR.unrated_currency_spend, spending.UNRATED_CURRENCY_SPEND_SQL),
    (CR.shipping_lead_times, shipping.SHIPPING_LEAD_TIMES_SQL),
    (CR.latest_shipping_status, shipping.LATEST_SHIPPING_STATUS_SQL),
    (CR.shipping_status_funnel, shipping.SHIPPING_STATUS_FUNNEL_SQL),
    (CR.settled_transactions, card_history.SETTLED_TRANSACTIONS_SQL),
    (CR.card_usage_audit, card_history.CARD_USAGE_AUDIT_SQL),
    (CR.lost_card_spend, card_history.LOST_CARD_SPEND_SQL),
    (CR.common_purchase_points, card_history.COMMON_PURCHASE_POINTS_SQL),
    (CR.card_states_by_month, card_history.CARD_STATES_BY_MONTH_SQL),
    (CR.card_activity_summary, quality.CARD_ACTIVITY_SUMMARY_SQL),
    (CR.status_combinations, quality.STATUS_COMBINATIONS_SQL),
    (CR.weekly_active_cards, quality.WEEKLY_ACTIVE_CARDS_SQL),
    (CR.conflicting_transaction_ids, quality.CONFLICTING_TRANSACTION_IDS_SQL),
    (CR.duplicate_transaction_rows, quality.DUPLICATE_TRANSACTION_ROWS_SQL),
    (CR.transaction_validation, quality.TRANSACTION_VALIDATION_SQL),
    (CR.card_instance_validation, quality.CARD_INSTANCE_VALIDATION_SQL),
    (CR.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    (CR.orphan_shipping_events, quality.ORPHAN_SHIPPING_EVENTS_SQL),
    (CR.rate_snapshot_validation, quality.RATE_SNAPSHOT_VALIDATION_SQL),
    (CR.usd_rate_day_changes, quality.USD_RATE_DAY_CHANGES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder_name):
    import os

    from table_access import data_dir

    folder = os.path.join(data_dir(), folder_name)
    assert_matches_sql(job(spark, folder), duck(folder), sql, job.__name__)


def _rank_within(sample, q, value):
    import math

    s = sorted(sample)
    n = len(s)
    lo = max(1, math.ceil((q - 0.01) * n))
    hi = max(1, math.ceil((q + 0.01) * n))
    return any(s[r - 1] == value for r in range(lo, min(hi, n) + 1))


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_adoption_quantiles_within_rank_bound(spark, folder_name):
    import os

    from table_access import data_dir

    folder = os.path.join(data_dir(), folder_name)
    ms = CR.build_milestones(spark, folder).collect()
    samples = {
        "activation_days": [
            (r.activation_date.date() - r.issued_date.date()).days
            for r in ms if r.activation_date and r.issued_date
        ],
        "first_use_days": [
            (r.first_used_date.date() - r.issued_date.date()).days
            for r in ms if r.first_used_date and r.issued_date
        ],
    }
    got = CR.adoption_delay_quantiles(spark, folder).collect()
    assert {(r.metric, r.q) for r in got} == {(m, q) for m in samples for q in (0.5, 0.9, 0.99) if samples[m]}
    for r in got:
        assert r.n == len(samples[r.metric])
        assert _rank_within(samples[r.metric], r.q, r.value), r


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_distinct_cards_estimate_within_bound(spark, folder_name):
    import os

    from pyspark.sql import functions as F

    from table_access import data_dir
    from ledgerflow.sources.tables import read_table

    folder = os.path.join(data_dir(), folder_name)
    exact = {
        r.merchant_name: (r.n, r.rows)
        for r in read_table(spark, folder, "card_transactions").groupBy("merchant_name")
        .agg(F.count_distinct("card_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    got = CR.merchant_distinct_cards_approx(spark, folder).collect()
    assert {r.merchant_name for r in got} == set(exact)
    for r in got:
        n, rows = exact[r.merchant_name]
        assert r.n_rows == rows
        assert abs(r.n_cards_approx - n) <= (2 if n < 40 else 0.05 * n), (r, n)


def test_rollup_counts_ids_without_repeating_transactions_per_level(spark):
    """The records are made up for the test."""
    rows = [(1, "a", "x"), (1, "a", "y"), (1, None, "x"), (1, None, None), (2, "a", "x"), (2, "a", "x"), (None, "b", "x")]
    counts = merchants.merchant_tx_counts_rollup(spark.createDataFrame(rows, "id long, merchant_name string, status string"))
    assert {tuple(r) for r in counts.collect()} == {
        ("merchant_status", "a", "x", 2), ("merchant_status", "a", "y", 1), ("merchant_status", None, "x", 1),
        ("merchant_status", None, None, 1), ("merchant_status", "b", "x", 0),
        ("merchant", "a", None, 2), ("merchant", None, None, 1), ("merchant", "b", None, 0), ("all", None, None, 2),
    }
    assert "distinct id" not in counts._jdf.queryExecution().optimizedPlan().toString()
