"""Properties: repeats and re-deliveries change nothing; plan shapes hold."""

import os

import pytest
from pyspark.sql import functions as F

from table_access import data_dir
from helpers import assert_same_rows, rows_of_spark
from ledgerflow.operators import cards as C
from ledgerflow.operators import merchants as M
from ledgerflow.operators import pages as P
from ledgerflow.operators import spending as S
from ledgerflow.sources.rates import usd_rates_latest
from ledgerflow.sources.tables import card_tables, read_table


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_dir(), "odd")
    t = card_tables(spark, folder)
    t["rates"] = usd_rates_latest(read_table(spark, folder, "rate_snapshots"))
    t["pages"] = read_table(spark, folder, "block_pages")
    return t


def reports(t, txs):
    return {
        "milestones": C.card_milestones(t["card"], t["card_instance"], t["card_instance_shipping"], txs),
        "slow": C.slow_adoption_cards(
            C.card_milestones(t["card"], t["card_instance"], t["card_instance_shipping"], txs)
        ),
        "counts": M.merchant_tx_counts(txs),
        "totals": S.card_spend_totals(txs, t["rates"]).drop("n_transactions"),
        "top": S.top_spending_cards(txs, t["rates"]),
    }


def test_repeated_and_reordered_transactions_change_nothing(tables):
    txs = tables["card_transactions"]
    noisy = txs.unionByName(txs.sample(fraction=0.3, seed=3)).repartition(5).sortWithinPartitions(F.rand(11))
    base, again = reports(tables, txs), reports(tables, noisy)
    for name in base:
        assert_same_rows(rows_of_spark(again[name]), rows_of_spark(base[name]), name)


def test_late_redeliveries_change_nothing(tables):
    pages = tables["pages"]
    offset = pages.agg(F.max("fetch_id")).first()[0] + 1
    replayed = pages.unionByName(pages.withColumn("fetch_id", F.col("fetch_id") + offset))
    for job in (P.normalize_block_transactions, lambda p: P.page_fee_stats(P.kept_pages(p))):
        assert_same_rows(rows_of_spark(job(replayed)), rows_of_spark(job(pages)), "replay")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, tables):
    top = S.top_spending_cards(tables["card_transactions"], tables["rates"])
    plan = plan_of(top)
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    for name, df in reports(tables, tables["card_transactions"]).items():
        assert "EvalPython" not in plan_of(df), name
    assert "EvalPython" not in plan_of(P.page_fee_stats(P.kept_pages(tables["pages"])))
    kept = plan_of(P.kept_pages(tables["pages"]))
    assert "WindowGroupLimit" in kept and "Partial" in kept
