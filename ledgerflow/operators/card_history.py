"""What happened to cards over time: settled transactions, monthly states, and
purchases around a loss or theft.

Joins move only what they need: lost instances and stolen cards are few next to
the transactions, months are merged from changes rather than listed per card.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import month_start
from ledgerflow.operators.keys import checked_broadcast
from ledgerflow.operators.spending import COMPLETED, RATES_CTE, with_usd

ACTIVATED, STOLEN = "activated", "reported_stolen"
LOST_OR_STOLEN = ("reported_lost", STOLEN)


def record_rank() -> Column:
    """A transaction record as a struct; the greatest of an id is its current record.

    A row that is not pending beats a pending one; then the latest date wins,
    then the greatest amount, then the last status. The remaining columns only
    break ties, so the result does not depend on the order of the rows.
    """
    status = F.lower(F.trim("status"))
    return F.struct(
        (~status.eqNullSafe("pending")).alias("final"), "tx_date", "transaction_amount", status.alias("status"),
        "card_id", "merchant_name", "transaction_currency",
    )


def settled_transactions(txs: DataFrame) -> DataFrame:
    """One row per transaction id: its current record (see :func:`record_rank`)."""
    return txs.groupBy("id").agg(F.max(record_rank()).alias("_row")).select("id", "_row.*").select(*txs.columns)


def card_usability(instances: DataFrame, changes: DataFrame) -> DataFrame:
    """Spans of time per card: how many of its instances are activated from ``since``
    until ``until`` (null: to this day), and the change that began the span.

    Each change adds or takes away one activated instance; the running sum per card is
    worked out over status changes only, never over payments.
    """
    order = ["changed_at", "change_id"]
    dated = changes.where("changed_at IS NOT NULL").distinct().withColumn(
        "active", (F.col("status") == ACTIVATED).cast("int")
    )
    was = F.lag("active", 1, 0).over(Window.partitionBy("card_instance_id").orderBy(*order))
    cards = instances.select(F.col("id").alias("card_instance_id"), "card_id").distinct()
    steps = dated.withColumn("step", F.col("active") - was).join(cards, "card_instance_id")
    by_card = Window.partitionBy("card_id").orderBy(*order)
    return steps.select(
        "card_id", F.col("changed_at").alias("since"), F.lead("changed_at").over(by_card).alias("until"), "status",
        F.sum("step").over(by_card.rowsBetween(Window.unboundedPreceding, 0)).alias("n_active"),
    )


def card_usage_audit(txs: DataFrame, instances: DataFrame, changes: DataFrame) -> DataFrame:
    """Completed payments at moments when no instance of the card was activated.

    ``tx_date`` is when the payment was authorized: the earliest date of its rows. The
    last status of any instance of the card tells why it wasn't usable; it is null for
    cards without instances or before their first change.
    """
    settled = settled_transactions(txs).where((F.col("status") == COMPLETED) & F.col("card_id").isNotNull())
    authorized = txs.groupBy("id").agg(F.min("tx_date").alias("tx_date")).where("tx_date IS NOT NULL")
    return unusable_payments(settled.select("id", "card_id").join(authorized, "id"), card_usability(instances, changes))


def unusable_payments(payments: DataFrame, spans: DataFrame) -> DataFrame:
    """Payments (``id``, ``card_id``, ``tx_date``) outside all spans in which their card
    was usable, with the last change of the card before them."""
    during = (
        (payments.card_id == spans.card_id) & (F.col("tx_date") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("tx_date") < F.col("until")))
    )
    return payments.join(spans, during, "left").where("n_active IS NULL OR n_active = 0").select(
        "id", payments.card_id, "tx_date", F.col("status").alias("last_status"), F.col("since").alias("last_changed_at")
    )


def lost_card_spend(instances: DataFrame, txs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per lost or stolen instance: completed spend on its card from the report
    until the next activation of any instance of the card.

    Spend counts distinct transaction tuples, as the spending reports do.
    """
    lost = F.col("deactivation_reason").isin(*LOST_OR_STOLEN) & F.col("deactivation_date").isNotNull()
    reports = instances.where(lost).select(
        "card_id", F.col("deactivation_date").alias("at"), F.lit(1).alias("is_report"),
        F.col("id").alias("instance_id"), "deactivation_reason",
    )
    activations = instances.where(F.col("activation_date").isNotNull()).select(
        "card_id", F.col("activation_date").alias("at"), F.lit(0).alias("is_report"),
    )
    # Activations of the same instant sort first, so only later ones end a window.
    later = Window.partitionBy("card_id").orderBy("at", "is_report").rowsBetween(1, Window.unboundedFollowing)
    windows = (
        reports.distinct().unionByName(activations, allowMissingColumns=True)
        .where(F.col("card_id").isNotNull())
        .withColumn("until", F.min(F.when(F.col("is_report") == 0, F.col("at"))).over(later))
        .where("is_report = 1")
    )
    spent = (
        txs.where(F.col("status") == COMPLETED)
        .select("id", "card_id", "tx_date", "transaction_amount", "transaction_currency")
        .join(checked_broadcast(windows.select("card_id", "instance_id", "at", "until")), "card_id")
        .where((F.col("tx_date") >= F.col("at")) & (F.col("until").isNull() | (F.col("tx_date") < F.col("until"))))
        .select("instance_id", "id", "transaction_amount", "transaction_currency")
        .distinct()
    )
    per_instance = with_usd(spent, rates).groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("usd").alias("spent_usd")
    )
    return windows.join(per_instance, "instance_id").select(
        "instance_id", "card_id", F.col("at").alias("deactivation_date"), "deactivation_reason",
        "n_transactions", "spent_usd",
    )


def common_purchase_points(instances: DataFrame, txs: DataFrame, days: int = 90) -> DataFrame:
    """Per merchant: how many of its transactions were made by cards reported
    stolen within ``days`` after, against the share over all merchants."""
    stolen = (
        instances.where((F.col("deactivation_reason") == STOLEN) & F.col("deactivation_date").isNotNull())
        .groupBy("card_id")
        .agg(F.min("deactivation_date").alias("_reported"))
    )
    before = (F.col("tx_date") < F.col("_reported")) & (
        F.col("tx_date") >= F.col("_reported") - F.make_dt_interval(F.lit(days))
    )
    rows = (
        txs.where(F.col("card_id").isNotNull() & F.col("merchant_name").isNotNull() & F.col("tx_date").isNotNull())
        .select("id", "card_id", "merchant_name", "tx_date")
        .join(checked_broadcast(stolen), "card_id", "left")
        .select("id", "card_id", "merchant_name", F.coalesce(before, F.lit(False)).alias("_exposed"))
    )
    exposed_id = F.when(F.col("_exposed"), F.col("id"))
    usual = rows.agg((F.count_distinct(exposed_id) / F.count_distinct("id")).alias("share")).scalar()
    return (
        rows.groupBy("merchant_name")
        .agg(
            F.count_distinct("id").alias("n_transactions"),
            F.count_distinct(exposed_id).alias("n_exposed"),
            F.count_distinct(F.when(F.col("_exposed"), F.col("card_id"))).alias("n_exposed_cards"),
        )
        .where("n_exposed > 0")
        .withColumn("lift", F.col("n_exposed") / F.col("n_transactions") / usual)
    )


def _last_of_month(rows: DataFrame, key: str, at: str, tie: str, value: str) -> DataFrame:
    """Per key and month: the ``value`` of its last row, in force from that month
    until the month of the key's next row."""
    last = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(
        key, month_start(at).alias("since")
    ).agg(F.max_by(value, F.struct(at, tie)).alias("value"))
    return last.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def card_states_by_month(instances: DataFrame, changes: DataFrame) -> DataFrame:
    """Cards per state at the end of each month with any change.

    A card's state is the last status of its latest instance. Each state a card
    passes through adds one to its first month and takes one from the month it
    ends in; only these few sums per month and state are carried forward.
    """
    latest = _last_of_month(instances, "card_id", "creation_date", "id", "id").select(
        F.col("value").alias("card_instance_id"), "since", "until"
    )
    states = _last_of_month(changes, "card_instance_id", "changed_at", "change_id", "status").select(
        "card_instance_id", F.col("value").alias("status"),
        F.col("since").alias("_since"), F.col("until").alias("_until"),
    )
    # least() skips NULLs, which stand for an open end.
    spans = latest.join(states, "card_instance_id").select(
        "status", F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until")
    ).where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    steps = spans.select("status", F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")),
    )).alias("s")).groupBy("status", "s.month").agg(F.sum("s.step").alias("step"))
    months = changes.where(F.col("changed_at").isNotNull()).select(month_start("changed_at").alias("month")).distinct()
    last = months.agg(F.max("month")).scalar()
    return (
        steps.where(F.col("month") <= last)
        .select("status", "step", F.explode(F.sequence("month", last, F.expr("interval 1 month"))).alias("month"))
        .groupBy("month", "status")
        .agg(F.sum("step").alias("n_cards"))
        .where("n_cards > 0")
        .join(months, "month", "left_semi")
        .select("month", "status", "n_cards")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the operators above with it.

SETTLED_TRANSACTIONS_SQL = """
WITH cleaned AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM card_transactions)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY status IS DISTINCT FROM 'pending' DESC, tx_date DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, status DESC NULLS LAST, card_id DESC NULLS LAST,
             merchant_name DESC NULLS LAST, transaction_currency DESC NULLS LAST) = 1
"""

LOST_CARD_SPEND_SQL = f"""
WITH {RATES_CTE},
lost AS (
    SELECT DISTINCT id AS instance_id, card_id, deactivation_date, deactivation_reason,
           (SELECT min(a.activation_date) FROM card_instance a
            WHERE a.card_id = i.card_id AND a.activation_date > i.deactivation_date) AS until
    FROM card_instance i
    WHERE deactivation_date IS NOT NULL AND deactivation_reason IN ('reported_lost', 'reported_stolen')
),
spent AS (
    SELECT DISTINCT l.instance_id, l.card_id, l.deactivation_date, l.deactivation_reason,
           t.id, t.transaction_amount, t.transaction_currency
    FROM lost l JOIN card_transactions t USING (card_id)
    WHERE t.status = 'completed' AND t.tx_date >= l.deactivation_date
      AND (l.until IS NULL OR t.tx_date < l.until)
)
SELECT instance_id, card_id, deactivation_date, deactivation_reason,
       count(*) AS n_transactions, sum(transaction_amount / nullif(dollar, 0)) AS spent_usd
FROM spent LEFT JOIN rates ON symbol = transaction_currency
GROUP BY ALL
"""

COMMON_PURCHASE_POINTS_SQL = """
WITH stolen AS (
    SELECT card_id, min(deactivation_date) AS reported FROM card_instance
    WHERE deactivation_reason = 'reported_stolen' GROUP BY card_id
), flagged AS (
    SELECT t.*, coalesce(tx_date < reported AND tx_date >= reported - INTERVAL 90 DAY, false) AS exposed
    FROM card_transactions t LEFT JOIN stolen USING (card_id)
    WHERE card_id IS NOT NULL AND merchant_name IS NOT NULL AND tx_date IS NOT NULL
), usual AS (
    SELECT count(DISTINCT id) FILTER (WHERE exposed) / count(DISTINCT id) AS share FROM flagged
)
SELECT merchant_name, count(DISTINCT id) AS n_transactions,
       count(DISTINCT id) FILTER (WHERE exposed) AS n_exposed,
       count(DISTINCT card_id) FILTER (WHERE exposed) AS n_exposed_cards,
       count(DISTINCT id) FILTER (WHERE exposed) / count(DISTINCT id) / any_value(share) AS lift
FROM flagged, usual GROUP BY merchant_name HAVING bool_or(exposed)
"""

CARD_STATES_BY_MONTH_SQL = """
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', changed_at) AS DATE) AS month
    FROM card_status_changes WHERE changed_at IS NOT NULL
), latest AS (
    SELECT month, card_id, id FROM months JOIN card_instance ON creation_date < month + INTERVAL 1 MONTH
    WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, card_id ORDER BY creation_date DESC, id DESC) = 1
), states AS (
    SELECT month, card_id, c.status
    FROM latest l JOIN card_status_changes c ON c.card_instance_id = l.id AND changed_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, card_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT month, status, count(*) AS n_cards FROM states GROUP BY month, status
"""

CARD_USAGE_AUDIT_SQL = f"""
WITH settled AS ({SETTLED_TRANSACTIONS_SQL}),
payments AS (
    SELECT s.id, s.card_id, (SELECT min(t.tx_date) FROM card_transactions t WHERE t.id = s.id) AS tx_date
    FROM settled s WHERE s.status = 'completed' AND s.card_id IS NOT NULL
), known AS (
    SELECT DISTINCT p.id, p.card_id, p.tx_date, i.id AS instance_id, c.change_id, c.changed_at, c.status
    FROM payments p
    LEFT JOIN card_instance i ON i.card_id = p.card_id
    LEFT JOIN card_status_changes c ON c.card_instance_id = i.id AND c.changed_at <= p.tx_date
    WHERE p.tx_date IS NOT NULL
), at_the_time AS (
    SELECT id, card_id, tx_date, instance_id, arg_max(status, (changed_at, change_id)) AS status
    FROM known GROUP BY ALL
), unusable AS (
    SELECT id FROM at_the_time GROUP BY id HAVING NOT coalesce(bool_or(status = 'activated'), false)
)
SELECT id, card_id, tx_date, arg_max(status, (changed_at, change_id)) FILTER (WHERE change_id IS NOT NULL) AS last_status,
       max(changed_at) AS last_changed_at
FROM known SEMI JOIN unusable USING (id) GROUP BY id, card_id, tx_date
"""
