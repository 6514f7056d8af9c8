"""Laws of the runnable jobs that store tables."""

import os

from table_access import data_dir
from helpers import assert_same_rows, rows_of_spark
from ledgerflow.operators import cards as C
from ledgerflow.operators import pages as P
from ledgerflow.plans import card_reports as CR
from ledgerflow.sources.tables import read_table


def folder():
    return os.path.join(data_dir(), "odd")


def test_validation_splits_every_row_once(spark, tmp_path):
    out = str(tmp_path)
    quarantine = CR.transaction_validation(spark, folder(), out_dir=out)
    clean = spark.read.parquet(f"{out}/clean")
    source = read_table(spark, folder(), "card_transactions")
    assert quarantine.where("reason IS NULL").count() == 0
    both = clean.unionByName(quarantine.drop("reason"))
    assert_same_rows(rows_of_spark(both), rows_of_spark(source), "clean + quarantine")


def test_preview_rows_come_from_the_report(spark):
    full = set(rows_of_spark(CR.merchant_tx_counts(spark, folder())))
    preview = rows_of_spark(CR.report_preview(spark, folder()))
    assert len(preview) == min(10, len(full)) == len(set(preview))
    assert set(preview) <= full


def test_report_run_stores_the_five_reports(spark, tmp_path):
    out = str(tmp_path)
    summary = {r.report: r.n_rows for r in CR.card_report_run(spark, folder(), out_dir=out).collect()}
    assert set(summary) == {
        "card_milestones", "slow_adoption_cards", "canceled_cards", "merchant_tx_counts", "top_spending_cards",
    }
    for name, job in CR.REPORTS.items():
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.count() == summary[name]
        assert_same_rows(rows_of_spark(stored), rows_of_spark(job(spark, folder())), name)


def test_rate_history_appends_only_new_replies(spark, tmp_path):
    table = str(tmp_path / "history")
    first = CR.usd_rates_history(spark, folder(), table=table).count()
    again = CR.usd_rates_history(spark, folder(), table=table).count()
    assert first == again > 0


def test_milestones_view_feeds_slow_adoption(spark):
    CR.card_milestones(spark, folder())
    from_view = rows_of_spark(C.slow_adoption_cards(spark.table(CR.MILESTONES_VIEW)))
    assert_same_rows(from_view, rows_of_spark(CR.slow_adoption_cards(spark, folder())), "view")


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from ledgerflow.__main__ import jobs, main

    assert {"card_milestones", "normalize_block_transactions", "card_cancellation_model"} <= set(jobs())
    out = str(tmp_path / "top")
    main(["top_spending_cards", folder(), "--out", out])
    assert_same_rows(
        rows_of_spark(spark.read.parquet(out)), rows_of_spark(CR.top_spending_cards(spark, folder())), "cli"
    )
    main(["--list"])
    assert "slow_adoption_cards" in capsys.readouterr().out


def test_page_figures_keep_transaction_lists_out_of_the_shuffle(spark):
    pages = read_table(spark, folder(), "block_pages")
    for report in (P.accepted_pages(pages), P.page_arrival_delays(P.kept_page_figures(pages)), P.kept_page_fee_stats(pages)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        window = next(line for line in plan.splitlines() if "Window " in line)
        below = plan[plan.index(window) + len(window):]
        # The first projection under the window names all that is shuffled.
        assert "AS data" not in below.splitlines()[1] and "data#" not in window
