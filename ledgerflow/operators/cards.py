"""Card lifecycle reports: order, issue, activation and first-use dates.

A card is ordered once (``card``), issued as one or more physical instances
(``card_instance``; replacements add rows), shipped (``card_instance_shipping``)
and used (``card_transactions``). Every report aggregates to one row per card
or per instance *before* joining, so joins see one row per key and a hot card
never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_gap, month_start
from ledgerflow.operators.keys import first_per_key

SHIPPED = "shipped"
# Tasks that share the transactions of one busy card.
ID_SLICES = 32


def instance_summary(instances: DataFrame) -> DataFrame:
    """Per card: first and latest instance, earliest activation, instance count.

    First is the earliest ``creation_date`` (ties: smallest id); latest the
    greatest (ties: greatest id). One aggregation, partial before the shuffle
    (sort-based, because the ordering key is a struct).
    """
    order = F.struct("creation_date", "id")
    return instances.groupBy("card_id").agg(
        F.min_by("id", order).alias("first_instance_id"),
        F.max_by("id", order).alias("latest_instance_id"),
        F.min("activation_date").alias("activation_date"),
        F.count(F.lit(1)).alias("n_instances"),
    )


def first_shipped_per_instance(shipping: DataFrame) -> DataFrame:
    """Earliest ``shipped`` event per instance (status compared exactly)."""
    return (
        shipping.where((F.col("status") == SHIPPED) & F.col("creation_date").isNotNull())
        .groupBy("card_instance_id")
        .agg(F.min("creation_date").alias("shipped_at"))
    )


def first_use_per_card(txs: DataFrame) -> DataFrame:
    """Earliest transaction of any status per card."""
    return (
        txs.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.min("tx_date").alias("first_used_date"))
    )


def card_milestones(
    cards: DataFrame, instances: DataFrame, shipping: DataFrame, txs: DataFrame
) -> DataFrame:
    """Order, issue, activation and first-use dates of every card.

    * ``ordered_date``: the card's ``creation_date``;
    * ``issued_date``: earliest ``shipped`` event of the card's *first*
      instance; shipments of replacements never count;
    * ``activation_date``: earliest activation over all instances;
    * ``first_used_date``: earliest transaction of any status.

    Instances and transactions naming no card are ignored. Instances are
    aggregated once per card (first instance and earliest activation
    together) and shipping once per instance, so every join below sees one
    row per key.
    """
    per_card = (
        instance_summary(instances)
        .select("card_id", "first_instance_id", "activation_date")
        .join(
            first_shipped_per_instance(shipping),
            F.col("first_instance_id") == F.col("card_instance_id"),
            "left",
        )
        .select("card_id", F.col("shipped_at").alias("issued_date"), "activation_date")
    )
    return (
        cards.select(F.col("id").alias("card_id"), F.col("creation_date").alias("ordered_date"))
        .join(per_card, "card_id", "left")
        .join(first_use_per_card(txs), "card_id", "left")
        .select("card_id", "ordered_date", "issued_date", "activation_date", "first_used_date")
    )


def slow_adoption_cards(
    milestones: DataFrame, activation_days: int = 3, first_use_days: int = 10
) -> DataFrame:
    """Cards activated more than ``activation_days`` and first used more than
    ``first_use_days`` calendar days after issue. Both tests are strict and
    a NULL date excludes the card."""
    return milestones.where(
        (day_gap("activation_date", "issued_date") > activation_days)
        & (day_gap("first_used_date", "issued_date") > first_use_days)
    ).select("card_id", "activation_date", "first_used_date")


def latest_instances(instances: DataFrame) -> DataFrame:
    """The latest instance of each card (greatest creation_date, then id)."""
    return first_per_key(
        instances, ["card_id"], [F.desc("creation_date"), F.desc("id")]
    )


def canceled_cards(instances: DataFrame) -> DataFrame:
    """Cards whose latest instance has a deactivation date, with days active.

    ``n_days_active`` counts calendar days from the latest instance's creation
    to its deactivation; earlier instances and the reason play no part.
    """
    return (
        latest_instances(instances.select("card_id", "id", "creation_date", "deactivation_date"))
        .where(F.col("deactivation_date").isNotNull())
        .select(
            "card_id",
            "deactivation_date",
            "creation_date",
            day_gap("deactivation_date", "creation_date").alias("n_days_active"),
        )
    )


def card_replacements(instances: DataFrame) -> DataFrame:
    """Per card: instance count, replacements, first and latest instance."""
    return instance_summary(instances).select(
        "card_id",
        "n_instances",
        (F.col("n_instances") - 1).alias("n_replacements"),
        "first_instance_id",
        "latest_instance_id",
    )


def deactivation_reason_counts(instances: DataFrame) -> DataFrame:
    """Deactivated instances per reason, split by latest versus earlier instance.

    The latest instance id of each card comes from a partial aggregation and
    is joined back on the (unique) instance id, so no window has to hold all
    instances of a card in one task.
    """
    latest_ids = instance_summary(instances).select(
        F.col("latest_instance_id").alias("id"), F.lit(True).alias("is_latest")
    )
    return (
        instances.where(F.col("deactivation_date").isNotNull())
        .select("id", "card_id", "deactivation_reason")
        .join(latest_ids, "id", "left")
        .select(
            "deactivation_reason",
            F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
            "card_id",
        )
        .groupBy("deactivation_reason", "is_latest")
        .agg(
            F.count(F.lit(1)).alias("n_instances"),
            F.count_distinct("card_id").alias("n_cards"),
        )
    )


def dormant_cards(milestones: DataFrame) -> DataFrame:
    """Cards never activated, and cards activated but never used."""
    category = (
        F.when(F.col("activation_date").isNull(), F.lit("never_activated"))
        .when(F.col("first_used_date").isNull(), F.lit("activated_never_used"))
    )
    return (
        milestones.select("card_id", category.alias("category"), "ordered_date", "activation_date")
        .where(F.col("category").isNotNull())
    )


def card_lifecycle_cohorts(milestones: DataFrame) -> DataFrame:
    """Per order month: cards ordered, issued, activated and used."""
    return milestones.groupBy(month_start("ordered_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count("issued_date").alias("n_issued"),
        F.count("activation_date").alias("n_activated"),
        F.count("first_used_date").alias("n_used"),
    )


def adoption_delay_quantiles(
    milestones: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of days from issue to activation and to first use.

    ``percentile_approx`` keeps a mergeable sketch per metric (partial
    aggregation), and with ``accuracy`` 10,000 its rank error is at most
    0.0001 * N. ``n`` is the exact sample size.
    """
    samples = milestones.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("activation_days").alias("metric"),
                    day_gap("activation_date", "issued_date").alias("value"),
                ),
                F.struct(
                    F.lit("first_use_days").alias("metric"),
                    day_gap("first_used_date", "issued_date").alias("value"),
                ),
            )
        ).alias("s")
    ).select("s.metric", "s.value").where(F.col("value").isNotNull())
    qs = list(quantiles)
    return (
        samples.groupBy("metric")
        .agg(
            F.percentile_approx("value", qs, accuracy).alias("values"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "metric",
            F.posexplode("values").alias("i", "value"),
            "n",
        )
        .select(
            "metric",
            F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
            F.col("value").cast("int").alias("value"),
            "n",
        )
    )


def cards_used_before_activation(milestones: DataFrame, txs: DataFrame) -> DataFrame:
    """Cards first used before their first activation, with how many
    distinct transactions predate that activation.

    An id has a row before the activation exactly when its earliest row
    does, so transactions are first reduced to one row per (card, id); the
    join with the early cards then moves ids, not rows. Each early card is
    repeated once per slice of ids, so a busy card is spread over many tasks.
    """
    early = milestones.where(F.col("first_used_date") < F.col("activation_date")).select(
        "card_id", "activation_date", "first_used_date"
    )
    per_id = (
        txs.where(F.col("card_id").isNotNull())
        .groupBy("card_id", "id")
        .agg(F.min("tx_date").alias("_first"))
        .withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(ID_SLICES)).cast("int"))
    )
    activations = early.select(
        "card_id", F.col("activation_date").alias("_act"),
        F.explode(F.sequence(F.lit(0), F.lit(ID_SLICES - 1))).alias("_slice"),
    )
    before = (
        per_id.join(activations, ["card_id", "_slice"])
        .where(F.col("_first") < F.col("_act"))
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("n_before"))
    )
    return early.join(before, "card_id", "left").select(
        "card_id",
        "activation_date",
        "first_used_date",
        F.coalesce("n_before", F.lit(0)).alias("n_before"),
    )


def canceled_status_mismatch(cards: DataFrame, instances: DataFrame) -> DataFrame:
    """Cards where ``card.status`` and the latest-instance rule disagree.

    Status-canceled: ``status`` is exactly ``REQUEST_CANCELED``. Rule-canceled:
    the card is in :func:`canceled_cards`. Ids of both sides are considered.
    """
    latest = latest_instances(
        instances.select("card_id", "id", "creation_date", "deactivation_date", "deactivation_reason")
    ).select(
        "card_id",
        F.col("deactivation_date").isNotNull().alias("in_canceled_cards"),
        F.col("deactivation_reason").alias("latest_reason"),
    )
    card_side = cards.select(F.col("id").alias("card_id"), F.col("status").alias("card_status"))
    joined = card_side.join(latest, "card_id", "full")
    in_rule = F.coalesce("in_canceled_cards", F.lit(False))
    by_status = F.coalesce(F.col("card_status") == "REQUEST_CANCELED", F.lit(False))
    return joined.where(by_status != in_rule).select(
        "card_id",
        "card_status",
        in_rule.alias("in_canceled_cards"),
        "latest_reason",
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the operators above with it.

MILESTONES_CTE = """
first_instance AS (
    SELECT card_id, id AS instance_id FROM (
        SELECT card_id, id,
               row_number() OVER (PARTITION BY card_id ORDER BY creation_date, id) AS rn
        FROM card_instance) WHERE rn = 1
),
issued AS (
    SELECT f.card_id, min(s.creation_date) AS issued_date
    FROM card_instance_shipping s JOIN first_instance f ON s.card_instance_id = f.instance_id
    WHERE s.status = 'shipped'
    GROUP BY f.card_id
),
activated AS (
    SELECT card_id, min(activation_date) AS activation_date FROM card_instance GROUP BY card_id
),
used AS (
    SELECT card_id, min(tx_date) AS first_used_date
    FROM card_transactions WHERE card_id IS NOT NULL GROUP BY card_id
),
milestones AS (
    SELECT c.id AS card_id, c.creation_date AS ordered_date, i.issued_date,
           a.activation_date, u.first_used_date
    FROM card c
    LEFT JOIN issued i ON i.card_id = c.id
    LEFT JOIN activated a ON a.card_id = c.id
    LEFT JOIN used u ON u.card_id = c.id
)
"""

CARD_MILESTONES_SQL = f"WITH {MILESTONES_CTE} SELECT * FROM milestones"

SLOW_ADOPTION_CARDS_SQL = f"""
WITH {MILESTONES_CTE}
SELECT card_id, activation_date, first_used_date FROM milestones
WHERE date_diff('day', CAST(issued_date AS DATE), CAST(activation_date AS DATE)) > 3
  AND date_diff('day', CAST(issued_date AS DATE), CAST(first_used_date AS DATE)) > 10
"""

LATEST_INSTANCE_CTE = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY creation_date DESC, id DESC) AS rn
        FROM card_instance) WHERE rn = 1
)
"""

CANCELED_CARDS_SQL = f"""
WITH {LATEST_INSTANCE_CTE}
SELECT card_id, deactivation_date, creation_date,
       CAST(date_diff('day', CAST(creation_date AS DATE), CAST(deactivation_date AS DATE)) AS INTEGER)
           AS n_days_active
FROM latest WHERE deactivation_date IS NOT NULL
"""

CARD_REPLACEMENTS_SQL = """
WITH ranked AS (
    SELECT card_id, id,
           row_number() OVER (PARTITION BY card_id ORDER BY creation_date, id) AS first_rn,
           row_number() OVER (PARTITION BY card_id ORDER BY creation_date DESC, id DESC) AS last_rn
    FROM card_instance
)
SELECT card_id, count(*) AS n_instances, count(*) - 1 AS n_replacements,
       max(id) FILTER (WHERE first_rn = 1) AS first_instance_id,
       max(id) FILTER (WHERE last_rn = 1) AS latest_instance_id
FROM ranked GROUP BY card_id
"""

DEACTIVATION_REASON_COUNTS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY creation_date DESC, id DESC) = 1
        AS is_latest
    FROM card_instance
)
SELECT deactivation_reason, is_latest, count(*) AS n_instances, count(DISTINCT card_id) AS n_cards
FROM ranked WHERE deactivation_date IS NOT NULL
GROUP BY deactivation_reason, is_latest
"""

DORMANT_CARDS_SQL = f"""
WITH {MILESTONES_CTE}
SELECT card_id,
       CASE WHEN activation_date IS NULL THEN 'never_activated' ELSE 'activated_never_used' END
           AS category,
       ordered_date, activation_date
FROM milestones WHERE activation_date IS NULL OR first_used_date IS NULL
"""

CARD_LIFECYCLE_COHORTS_SQL = f"""
WITH {MILESTONES_CTE}
SELECT CAST(date_trunc('month', ordered_date) AS DATE) AS cohort_month, count(*) AS n_cards,
       count(issued_date) AS n_issued, count(activation_date) AS n_activated,
       count(first_used_date) AS n_used
FROM milestones GROUP BY 1
"""

CARDS_USED_BEFORE_ACTIVATION_SQL = f"""
WITH {MILESTONES_CTE},
early AS (
    SELECT card_id, activation_date, first_used_date FROM milestones
    WHERE first_used_date < activation_date
)
SELECT e.card_id, e.activation_date, e.first_used_date,
       count(DISTINCT t.id) FILTER (WHERE t.tx_date < e.activation_date) AS n_before
FROM early e LEFT JOIN card_transactions t ON t.card_id = e.card_id
GROUP BY e.card_id, e.activation_date, e.first_used_date
"""

CANCELED_STATUS_MISMATCH_SQL = f"""
WITH {LATEST_INSTANCE_CTE},
rule AS (
    SELECT card_id, deactivation_date IS NOT NULL AS in_canceled_cards,
           deactivation_reason AS latest_reason
    FROM latest
),
both_sides AS (
    SELECT coalesce(c.id, r.card_id) AS card_id, c.status AS card_status,
           coalesce(r.in_canceled_cards, false) AS in_canceled_cards, r.latest_reason
    FROM card c FULL OUTER JOIN rule r ON r.card_id = c.id
)
SELECT * FROM both_sides
WHERE coalesce(card_status = 'REQUEST_CANCELED', false) <> in_canceled_cards
"""
