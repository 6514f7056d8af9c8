"""The cancellation model must beat chance on cards it was not trained on."""

import os

from pyspark.sql import functions as F

from table_access import data_dir
from ledgerflow.operators import cancellation as K
from ledgerflow.plans import card_reports
from ledgerflow.sources.rates import usd_rates_latest
from ledgerflow.sources.tables import card_tables, read_table


def test_holdout_auc_and_scores(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    t = card_tables(spark, folder)
    rates = usd_rates_latest(read_table(spark, folder, "rate_snapshots"))
    training = K.training_set(t["card"], t["card_instance"], t["card_transactions"], rates).cache()
    n_train = training.count()
    positives = training.where("label = 1").count()
    assert 0 < positives < n_train
    # Features look only before the cutoff: no negative gaps to the cutoff.
    assert training.where((F.col("days_since_last_tx") < -1) | (F.col("tenure_days") < 0)).count() == 0
    _, auc = K.train_cancellation_model(training)
    assert auc > 0.6
    scored = card_reports.card_cancellation_model(spark, folder)
    rows = scored.collect()
    active = K.scoring_set(t["card"], t["card_instance"], t["card_transactions"], rates).count()
    assert len(rows) == active
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
    assert [r.cancel_probability for r in rows] == sorted((r.cancel_probability for r in rows), reverse=True)


def test_single_class_scores_the_observed_rate(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    t = card_tables(spark, folder)
    rates = usd_rates_latest(read_table(spark, folder, "rate_snapshots"))
    only_active = K.training_set(t["card"], t["card_instance"], t["card_transactions"], rates).where("label = 0")
    model, auc = K.train_cancellation_model(only_active)
    assert model is None and auc != auc
    scored = K.score_active_cards(model, only_active.limit(5), 0.0).collect()
    assert [r.cancel_probability for r in scored] == [0.0] * len(scored)
