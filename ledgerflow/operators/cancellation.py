"""Which active cards are likely to be canceled next.

A card counts as canceled when its latest instance is deactivated (the rule
of :func:`ledgerflow.operators.cards.canceled_cards`). The model answers
"will this card be canceled within the next ``horizon_days``?":

* the data ends at ``end``, the last date seen anywhere; the training date is
  ``t0 = end - horizon_days``;
* training cards are those ordered before ``t0`` whose latest instance at
  ``t0`` was not yet deactivated; a card's label is 1 when its latest
  instance was deactivated in ``(t0, end]``;
* every feature of a card is computed from rows dated before the card's
  cutoff — ``t0`` for training, ``end`` for scoring — so nothing after the
  cutoff leaks in;
* scored cards are those whose latest instance is active at ``end``.

Features: ``tenure_days``; ``n_replacements`` and ``n_lost_or_stolen``
(instances created before the cutoff, and those reported lost or stolen);
``activation_delay_days`` (-1 if never activated); ``n_tx``, ``n_declined``,
``n_refunded``, ``n_tx_90d``, ``completed_usd`` and ``days_since_last_tx``
(-1 if none).

Transactions are reduced to one row per (card, day) before the join with the
per-card cutoffs, so that join moves days, not transactions. A logistic
regression (Spark MLlib; gradients are aggregated across executors) is fit
on a random 80% of the training cards and measured by area under the ROC
curve on the other 20%.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_gap
from ledgerflow.operators.cards import latest_instances
from ledgerflow.operators.spending import with_usd

FEATURES = (
    "tenure_days", "n_replacements", "n_lost_or_stolen", "activation_delay_days",
    "n_tx", "n_declined", "n_refunded", "n_tx_90d", "completed_usd", "days_since_last_tx",
)
LOST_OR_STOLEN = ("reported_lost", "reported_stolen")


def data_end(instances: DataFrame, txs: DataFrame) -> Column:
    """The last date seen anywhere, from two scalar subqueries."""
    return F.greatest(
        txs.agg(F.max("tx_date")).scalar(),
        instances.agg(F.max(F.greatest("creation_date", "activation_date", "deactivation_date"))).scalar(),
    )


def daily_activity(txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per (card, day): distinct transactions, declined, refunded, completed USD.

    Repeated rows count once, and the pending and final rows of one id are one
    transaction of their day.
    """
    usd = with_usd(
        txs.where(F.col("card_id").isNotNull() & F.col("tx_date").isNotNull())
        .select("card_id", "id", F.to_date("tx_date").alias("day"), "status",
                "transaction_amount", "transaction_currency")
        .distinct(),
        rates,
    )
    per_id = usd.groupBy("card_id", "id", "day").agg(
        F.bool_or(F.col("status") == "declined").alias("_declined"),
        F.bool_or(F.col("status") == "refunded").alias("_refunded"),
        F.sum(F.when(F.col("status") == "completed", F.col("usd"))).alias("_usd"),
    )
    return per_id.groupBy("card_id", "day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_declined").alias("_declined"),
        F.count_if("_refunded").alias("_refunded"),
        F.sum("_usd").alias("_usd"),
    )


def features_as_of(cutoffs: DataFrame, instances: DataFrame, daily: DataFrame) -> DataFrame:
    """Features of each card of ``cutoffs`` (card_id, ordered_date, cutoff,
    label) from the rows dated before its cutoff."""
    cut = cutoffs.select("card_id", "cutoff")
    inst = (
        instances.join(cut, "card_id")
        .where(F.col("creation_date") < F.col("cutoff"))
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("_instances"),
            F.count_if(
                F.col("deactivation_reason").isin(*LOST_OR_STOLEN) & (F.col("deactivation_date") < F.col("cutoff"))
            ).alias("n_lost_or_stolen"),
            F.min(F.when(F.col("activation_date") < F.col("cutoff"), F.col("activation_date"))).alias("_activated"),
        )
    )
    tx = (
        daily.join(cut.select("card_id", F.to_date("cutoff").alias("_cut_day")), "card_id")
        .where(F.col("day") < F.col("_cut_day"))
        .groupBy("card_id")
        .agg(
            F.sum("_n").alias("n_tx"),
            F.sum("_declined").alias("n_declined"),
            F.sum("_refunded").alias("n_refunded"),
            F.sum(F.when(F.date_diff("_cut_day", "day") <= 90, F.col("_n"))).alias("n_tx_90d"),
            F.sum("_usd").alias("completed_usd"),
            F.max("day").alias("_last_day"),
        )
    )
    joined = cutoffs.join(inst, "card_id", "left").join(tx, "card_id", "left")
    zero = F.lit(0)
    return joined.select(
        "card_id",
        "label",
        "cutoff",
        day_gap("cutoff", "ordered_date").cast("double").alias("tenure_days"),
        F.greatest(F.coalesce("_instances", zero) - 1, zero).cast("double").alias("n_replacements"),
        F.coalesce("n_lost_or_stolen", zero).cast("double").alias("n_lost_or_stolen"),
        F.coalesce(day_gap("_activated", "ordered_date"), F.lit(-1)).cast("double").alias("activation_delay_days"),
        F.coalesce("n_tx", zero).cast("double").alias("n_tx"),
        F.coalesce("n_declined", zero).cast("double").alias("n_declined"),
        F.coalesce("n_refunded", zero).cast("double").alias("n_refunded"),
        F.coalesce("n_tx_90d", zero).cast("double").alias("n_tx_90d"),
        F.coalesce("completed_usd", F.lit(0.0)).alias("completed_usd"),
        F.coalesce(day_gap("cutoff", "_last_day"), F.lit(-1)).cast("double").alias("days_since_last_tx"),
    )


def training_set(
    cards: DataFrame, instances: DataFrame, txs: DataFrame, rates: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Cards active at ``t0 = end - horizon_days`` with features as of ``t0``
    and ``label`` 1 when canceled in ``(t0, end]``."""
    end = data_end(instances, txs)
    t0 = end - F.make_dt_interval(F.lit(horizon_days))
    at_t0 = latest_instances(
        instances.where(F.col("creation_date") < t0).select("card_id", "id", "creation_date", "deactivation_date")
    ).select("card_id", F.col("deactivation_date").alias("_deactivated_t0"))
    now = latest_instances(
        instances.select("card_id", "id", "creation_date", "deactivation_date")
    ).select("card_id", F.col("deactivation_date").alias("_deactivated_end"))
    canceled_later = (F.col("_deactivated_end") > t0) & (F.col("_deactivated_end") <= end)
    cutoffs = (
        cards.select(F.col("id").alias("card_id"), F.col("creation_date").alias("ordered_date"))
        .where(F.col("ordered_date") < t0)
        .join(at_t0, "card_id", "left")
        .where(F.col("_deactivated_t0").isNull() | (F.col("_deactivated_t0") >= t0))
        .join(now, "card_id", "left")
        .select(
            "card_id", "ordered_date", t0.alias("cutoff"),
            F.coalesce(canceled_later, F.lit(False)).cast("double").alias("label"),
        )
    )
    return features_as_of(cutoffs, instances, daily_activity(txs, rates))


def scoring_set(cards: DataFrame, instances: DataFrame, txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Cards whose latest instance is active at the end of the data (or that
    have no instance yet), with features as of the end."""
    end = data_end(instances, txs)
    now = latest_instances(
        instances.select("card_id", "id", "creation_date", "deactivation_date")
    ).select("card_id", "deactivation_date")
    cutoffs = (
        cards.select(F.col("id").alias("card_id"), F.col("creation_date").alias("ordered_date"))
        .join(now, "card_id", "left")
        .where(F.col("deactivation_date").isNull())
        .select("card_id", "ordered_date", end.alias("cutoff"), F.lit(0.0).alias("label"))
    )
    return features_as_of(cutoffs, instances, daily_activity(txs, rates))


def cancellation_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def _n_classes(df: DataFrame) -> int:
    return df.select("label").distinct().count()


def train_cancellation_model(
    features: DataFrame, holdout: float = 0.2, seed: int = 7
) -> tuple[PipelineModel | None, float]:
    """Fit on a random ``1 - holdout`` share of the training cards; return the
    model and its area under the ROC curve on the held-out cards.

    With a single class among the training cards nothing can be learned: the
    model is ``None`` (score with the observed rate). The AUC is NaN when the
    held-out cards hold a single class.
    """
    train, test = features.randomSplit([1.0 - holdout, holdout], seed=seed)
    if _n_classes(train) < 2:
        return None, float("nan")
    model = cancellation_pipeline().fit(train)
    if _n_classes(test) < 2:
        return model, float("nan")
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(test)
    )
    return model, auc


def score_active_cards(
    model: PipelineModel | None, features: DataFrame, base_rate: Column | float = 0.0
) -> DataFrame:
    """Probability of cancellation within the horizon for each scored card;
    without a model, every card gets ``base_rate``."""
    if model is None:
        scored = features.withColumn("cancel_probability", F.lit(base_rate).cast("double"))
    else:
        scored = model.transform(features).withColumn(
            "cancel_probability", vector_to_array("probability")[1]
        )
    return scored.select(
        "card_id", "cancel_probability",
        "tenure_days", "n_replacements", "days_since_last_tx", "n_tx_90d",
    )
