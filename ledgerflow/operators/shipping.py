"""Shipping reports over ``card_instance_shipping`` events.

Events have no id, repeat now and then, and statuses are compared exactly
(``'SHIPPED'`` and ``'shipped '`` are not ``'shipped'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import day_gap


def shipping_lead_times(instances: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per shipped instance: first shipment, days from creation, first delivery.

    Events are reduced to one row per instance before the join with the
    instances; events of unknown instances drop out at the inner join.
    """
    dated = F.col("creation_date").isNotNull()
    per_instance = shipping.groupBy("card_instance_id").agg(
        F.min(F.when(dated & (F.col("status") == "shipped"), F.col("creation_date"))).alias("first_shipped"),
        F.min(F.when(dated & (F.col("status") == "delivered"), F.col("creation_date"))).alias("first_delivered"),
    ).where(F.col("first_shipped").isNotNull())
    inst = instances.select(
        F.col("id").alias("card_instance_id"), "card_id", F.col("creation_date").alias("_created")
    )
    return per_instance.join(inst, "card_instance_id").select(
        "card_instance_id",
        "card_id",
        "first_shipped",
        day_gap("first_shipped", "_created").alias("lead_days"),
        "first_delivered",
    )


def latest_shipping_status(shipping: DataFrame) -> DataFrame:
    """The most recent status of every instance with dated events.

    Ties on the latest time go to the smallest status string. Events are
    first reduced per (instance, time), then per instance, both with partial
    aggregation.
    """
    per_time = (
        shipping.where(F.col("creation_date").isNotNull())
        .groupBy("card_instance_id", "creation_date")
        .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("_n"))
    )
    return per_time.groupBy("card_instance_id").agg(
        F.max_by("status", "creation_date").alias("status"),
        F.max("creation_date").alias("status_at"),
        F.sum("_n").alias("n_events"),
    )


def shipping_status_funnel(instances: DataFrame, shipping: DataFrame) -> DataFrame:
    """How many known instances, and cards, ever reached each shipping status.

    Statuses are taken as written. Events are first reduced to distinct
    (instance, status) pairs and joined with the instances (unknown instances
    drop out), so the per-status counts never see repeated events.
    """
    reached = (
        shipping.select("card_instance_id", "status").distinct()
        .join(instances.select(F.col("id").alias("card_instance_id"), "card_id"), "card_instance_id")
    )
    return reached.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.count_distinct("card_id").alias("n_cards"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns; the tests compare the operators above with it.

SHIPPING_LEAD_TIMES_SQL = """
WITH per_instance AS (
    SELECT card_instance_id,
           min(creation_date) FILTER (WHERE status = 'shipped') AS first_shipped,
           min(creation_date) FILTER (WHERE status = 'delivered') AS first_delivered
    FROM card_instance_shipping GROUP BY card_instance_id
)
SELECT p.card_instance_id, i.card_id, p.first_shipped,
       CAST(date_diff('day', CAST(i.creation_date AS DATE), CAST(p.first_shipped AS DATE)) AS INTEGER)
           AS lead_days,
       p.first_delivered
FROM per_instance p JOIN card_instance i ON i.id = p.card_instance_id
WHERE p.first_shipped IS NOT NULL
"""

LATEST_SHIPPING_STATUS_SQL = """
WITH dated AS (SELECT * FROM card_instance_shipping WHERE creation_date IS NOT NULL),
ranked AS (
    SELECT card_instance_id, status, creation_date,
           row_number() OVER (PARTITION BY card_instance_id ORDER BY creation_date DESC, status ASC) AS rn,
           count(*) OVER (PARTITION BY card_instance_id) AS n_events
    FROM dated
)
SELECT card_instance_id, status, creation_date AS status_at, n_events FROM ranked WHERE rn = 1
"""

SHIPPING_STATUS_FUNNEL_SQL = """
WITH reached AS (
    SELECT DISTINCT s.card_instance_id, s.status, i.card_id
    FROM card_instance_shipping s JOIN card_instance i ON i.id = s.card_instance_id
)
SELECT status, count(*) AS n_instances, count(DISTINCT card_id) AS n_cards
FROM reached GROUP BY status
"""
