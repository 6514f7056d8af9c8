"""Card milestones that stay right when source records are withdrawn.

A milestone is the earliest of several dates. When its record is withdrawn, the next one
takes over, so all dates are kept, each with the number of records that carry it. A
withdrawal subtracts from these numbers; the milestones of the cards it concerns are
then worked out again from the dates that remain.

Everything a batch changes is committed together (see
:mod:`ledgerflow.streaming.batch_store`). Batches are numbered; one that is delivered
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cards import SHIPPED, card_milestones
from ledgerflow.streaming.batch_store import BatchStore
from ledgerflow.streaming.changelog import BATCH_COLUMN, latest, tagged

# The columns of each source table that milestones depend on.
RECORDS = {
    "card": "id long, creation_date timestamp_ntz",
    "card_instance": "id long, card_id long, creation_date timestamp_ntz, activation_date timestamp_ntz",
    "card_instance_shipping": "card_instance_id long, status string, creation_date timestamp_ntz",
    "card_transactions": "card_id long, tx_date timestamp_ntz",
}


def _names(table: str) -> list[str]:
    return [column.split()[0] for column in RECORDS[table].split(", ")]


def _counted(table: str, rows: DataFrame, sign: int) -> DataFrame:
    """Different records of a table and how many are added or, with -1, withdrawn."""
    if table == "card_instance_shipping":
        rows = rows.where(F.col("status") == SHIPPED)
    return rows.groupBy(*_names(table)).agg((sign * F.count(F.lit(1))).alias("n"))


def _update(spark: SparkSession, root: str, number: int, tables: dict[str, DataFrame], sign: int) -> None:
    store = BatchStore(spark, root)
    if store.has(number):
        return
    batch = store.begin(number)
    records, changed = {}, {}
    for table, schema in RECORDS.items():
        given = tables.get(table)
        rows = spark.createDataFrame([], f"{schema}, n long") if given is None else _counted(table, given, sign)
        changed[table] = batch.write(table, rows)
        records[table] = store.read(table, f"{schema}, n long").unionByName(changed[table])
    shipped = records["card_instance"].join(
        changed["card_instance_shipping"], F.col("id") == F.col("card_instance_id"), "left_semi"
    )
    concerned = (
        changed["card"].select(F.col("id").alias("card_id")).unionByName(changed["card_instance"].select("card_id"))
        .unionByName(shipped.select("card_id")).unionByName(changed["card_transactions"].select("card_id")).distinct()
    )

    def remaining(table: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_names(table)).agg(F.sum("n").alias("n")).where("n > 0").drop("n")

    cards = records["card"].join(concerned, F.col("id") == F.col("card_id"), "left_semi")
    instances = remaining("card_instance", records["card_instance"].join(concerned, "card_id", "left_semi"))
    shipping = records["card_instance_shipping"].join(instances, F.col("card_instance_id") == instances.id, "left_semi")
    milestones = card_milestones(
        remaining("card", cards), instances, remaining("card_instance_shipping", shipping),
        remaining("card_transactions", records["card_transactions"].join(concerned, "card_id", "left_semi")),
    )
    batch.write("milestones", tagged(milestones, number))
    batch.commit()


def add_records(spark: SparkSession, root: str, number: int, tables: dict[str, DataFrame]) -> None:
    """Take in a numbered batch of rows of the card tables, given by table name."""
    _update(spark, root, number, tables, 1)


def withdraw_records(spark: SparkSession, root: str, number: int, tables: dict[str, DataFrame]) -> None:
    """Take back rows that were added before; of repeated rows, as many as are given."""
    _update(spark, root, number, tables, -1)


def milestones(spark: SparkSession, root: str) -> DataFrame:
    """Milestones of every card, as of the last batch."""
    return latest(BatchStore(spark, root).read("milestones"), ["card_id"]).drop(BATCH_COLUMN)
