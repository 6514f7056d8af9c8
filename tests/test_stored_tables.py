"""Stored tables that shrink, forget and answer later questions. All rows are made up,
but for those read from the folder of test tables."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from ledgerflow.operators import merchants
from ledgerflow.operators.cards import card_milestones
from ledgerflow.plans import card_reports, corrections
from ledgerflow.schemas import TABLES
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table


def day(number, seconds=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=number, seconds=seconds)


def status_at(log, instance, moment):
    known = [(r.changed_at, r.change_id, r.status) for r in log
             if r.card_instance_id == instance and r.changed_at and r.changed_at <= moment]
    return max(known)[2] if known else None


def test_milestones_follow_random_additions_and_withdrawals(spark):
    rng = random.Random(2)

    def rows(table, n):
        made = {
            "card": lambda i: (i, day(rng.randrange(5)), "ACTIVE"),
            "card_instance": lambda i: (i, rng.randrange(8), day(rng.randrange(9)), rng.choice([None, day(rng.randrange(20))]), None, "created", None),
            "card_instance_shipping": lambda i: (rng.randrange(30), rng.choice(["shipped", "created"]), rng.choice([None, day(rng.randrange(30))])),
            "card_transactions": lambda i: (i, rng.choice([None, *range(8)]), rng.choice([None, day(rng.randrange(40))]), "m", "completed", 1.0, "USD"),
        }[table]
        found = [made(i) for i in range(n)]
        # Repeated rows, of which one copy may go while another stays.
        return found if table in ("card", "card_instance") else found + found[: n // 2]

    held = {table: rows(table, n) for table, n in
            (("card", 8), ("card_instance", 30), ("card_instance_shipping", 40), ("card_transactions", 60))}

    def frames(part):
        return {table: spark.createDataFrame(found, TABLES[table]) for table, found in part.items()}

    root = new_work_dir(spark, "corrections-test")
    later = {table: [found.pop() for _ in range(len(found) // 3)] for table, found in held.items() if table != "card"}
    corrections.add_records(spark, root, 0, frames(held))
    for number in range(1, 5):
        if number == 2:
            corrections.add_records(spark, root, number, frames(later))
            for table, found in later.items():
                held[table] += found
        else:
            gone = {t: [held[t].pop(rng.randrange(len(held[t]))) for _ in range(6)] for t in ("card_instance", "card_transactions", "card_instance_shipping")}
            for _ in range(2):
                corrections.withdraw_records(spark, root, number, frames(gone))
        remain = frames(held)
        want = card_milestones(*(remain[t] for t in corrections.RECORDS))
        got = corrections.milestones(spark, root)
        assert got.columns == want.columns
        assert_same_rows(rows_of_spark(got), rows_of_spark(want), f"batch {number}")


def exact_reach(txs, first, last):
    cards = defaultdict(set)
    for r in txs:
        if r.merchant_name is not None and r.card_id is not None and r.tx_date and first <= r.tx_date.date() <= last:
            cards[r.merchant_name].add(r.card_id)
    return {name: len(found) for name, found in cards.items()}


def close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_reach_of_any_days_comes_from_the_stored_summaries(spark, sf001, tmp_path):
    out = str(tmp_path)
    reach = card_reports.merchant_reach_28d(spark, sf001, out_dir=out).collect()
    txs = read_table(spark, sf001, "card_transactions").select("merchant_name", "card_id", "tx_date").collect()
    days = {(r.merchant_name, r.tx_date.date()) for r in txs if r.merchant_name is not None and r.card_id is not None and r.tx_date}
    assert {(r.merchant_name, r.day) for r in reach} == days and len(reach) == len(days)
    for last in random.Random(3).sample(sorted({r.day for r in reach}), 8):
        exact = exact_reach(txs, last - dt.timedelta(27), last)
        assert all(close(r.n_cards_approx, exact[r.merchant_name]) for r in reach if r.day == last)
    stored = spark.read.parquet(f"{out}/card_sketches")
    for first, last in (("2018-01-01", "2020-12-31"), ("2019-02-03", "2019-07-01")):
        exact = exact_reach(txs, dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        got = {r.merchant_name: r.n_cards_approx for r in merchants.cards_within(stored, first, last).collect()}
        assert got.keys() == exact.keys() and all(close(got[m], exact[m]) for m in exact)
    assert stored.where(F.col("merchant_name").isNull()).count() == 0
