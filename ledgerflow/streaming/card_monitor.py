"""The whole transaction monitor as one stream.

Each batch of transaction records is checked and stored: bad records with their reason,
what is known of every transaction the batch touched, and alerts for payments made
while no copy of the card was usable. All of this is committed together (see
:mod:`ledgerflow.streaming.batch_store`), so wherever a run is stopped, the next one goes
on with neither gaps nor repeats.

A record that is equal to an earlier one in all columns is dropped, however late it
comes: each batch is compared with the stored records, so the stream keeps no state that
grows with them. Of each transaction a batch only stores
sums that can be added up later, so nothing already stored has to be rewritten.
Transaction ids are never null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.operators import card_history as H
from ledgerflow.operators.keys import checked_broadcast
from ledgerflow.operators.quality import TRANSACTION_VALIDATION_SQL, validate_transactions
from ledgerflow.operators.spending import COMPLETED
from ledgerflow.streaming.batch_store import Batch, BatchStore
from ledgerflow.streaming.changelog import BATCH_COLUMN, COMPACT_EVERY, latest, tagged
from ledgerflow.streaming.sinks import AVAILABLE_NOW

RECORD = (
    "struct<final:boolean,tx_date:timestamp_ntz,transaction_amount:double,status:string,card_id:long,"
    "merchant_name:string,transaction_currency:string>"
)
SUMS = f"id long, n_records long, n_quarantined long, current {RECORD}, authorized_at timestamp_ntz"


@dataclass
class CardTables:
    """What records are checked against: cards, their copies, the status changes of
    these, and the latest exchange rates."""

    cards: DataFrame
    instances: DataFrame
    changes: DataFrame
    rates: DataFrame


def _sums(checked: DataFrame) -> DataFrame:
    clean = F.col("reason").isNull()
    return checked.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("reason").alias("n_quarantined"),
        F.max(F.when(clean, H.record_rank())).alias("current"), F.min(F.when(clean, F.col("tx_date"))).alias("authorized_at"),
    )


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("id").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_quarantined").alias("n_quarantined"),
        F.max("current").alias("current"), F.min("authorized_at").alias("authorized_at"),
    )


def _unseen(store: BatchStore, records: DataFrame) -> DataFrame:
    """The different records of a batch that no earlier batch had."""
    columns = schemas.CARD_TRANSACTIONS.names
    return records.select(*columns).subtract(store.read("records", schemas.CARD_TRANSACTIONS).select(*columns))


def _judged(store: BatchStore, batch: Batch, new: DataFrame, tables: CardTables) -> DataFrame:
    """Every transaction of a batch that needs an alert, and those of earlier batches
    that need none (any more), with null in place of the alert."""
    earlier = store.read("transactions", SUMS).join(checked_broadcast(new.select("id")), "id", "left_semi")
    known = _added_up(new.unionByName(earlier))
    payments = known.where((F.col("current.status") == COMPLETED) & F.col("authorized_at").isNotNull()).select(
        "id", "current.card_id", F.col("authorized_at").alias("tx_date")
    )
    # Written, because each use of them would add up the sums again.
    payments = batch.write("payments", payments)
    # Only the history of the cards that paid is put in order.
    paying = checked_broadcast(payments.select("card_id").distinct())
    instances = tables.instances.join(paying, "card_id", "left_semi")
    copies = checked_broadcast(instances.select(F.col("id").alias("card_instance_id")).distinct())
    spans = H.card_usability(instances, tables.changes.join(copies, "card_instance_id", "left_semi"))
    found = H.unusable_payments(payments, spans)
    alerts = found.select("id", F.struct(*[c for c in found.columns if c != "id"]).alias("alert"))
    return earlier.select("id").distinct().join(alerts, "id", "full")


def store_batch(store: BatchStore, records: DataFrame, number: int, tables: CardTables) -> None:
    """Take in one batch of records; does nothing if it was taken in before."""
    if store.has(number):
        return
    batch = store.begin(number)
    # Written first, because each use of these rows would compare them again.
    arrived = batch.write("arrivals", _unseen(store, records))
    checked = batch.write("records", validate_transactions(arrived, tables.cards, tables.rates))
    new = batch.write("transactions", _sums(checked))
    batch.write("alerts", tagged(_judged(store, batch, new, tables), number))
    batch.commit()


def compact(store: BatchStore) -> None:
    """Merge the batches of every table: one row per transaction, one per alert."""
    store.compact("transactions", _added_up)
    store.compact("alerts", lambda rows: latest(rows, ["id"]))
    store.compact("records")


def start_monitor(
    records: DataFrame, tables: CardTables, out_dir: str, checkpoint_dir: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Run the monitor over a stream of records, storing its tables in ``out_dir``."""

    def take_in(batch: DataFrame, number: int) -> None:
        store = BatchStore(batch.sparkSession, out_dir)
        store_batch(store, batch, number, tables)
        if number % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(store)

    return (
        records.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{checkpoint_dir}/cards")
        .queryName("card_monitor").trigger(**trigger).start()
    )


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each bad record once, with the first check it failed."""
    return BatchStore(spark, out_dir).read("records").where("reason IS NOT NULL")


def current_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current record of every transaction that has a clean one."""
    known = _added_up(BatchStore(spark, out_dir).read("transactions", SUMS)).where("current IS NOT NULL")
    return known.select("id", "current.*").drop("final")


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Payments that went through although no copy of the card was usable."""
    return latest(BatchStore(spark, out_dir).read("alerts"), ["id"]).where("alert IS NOT NULL").select("id", "alert.*")


def transaction_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of the records of every transaction."""
    known = _added_up(BatchStore(spark, out_dir).read("transactions", SUMS))
    alerted = alerts(spark, out_dir).select("id", F.lit(True).alias("alerted"))
    return known.join(alerted, "id", "left").select(
        "id", "n_records", "n_quarantined", "current.status", F.coalesce("alerted", F.lit(False)).alias("alerted")
    )


# Reference SQL (DuckDB, tables as views under their names) for the accounts; the tests
# compare the monitor with it.

TRANSACTION_ACCOUNTS_SQL = f"""
WITH all_records AS (SELECT DISTINCT * FROM card_transactions),
quarantined AS (SELECT DISTINCT * FROM ({TRANSACTION_VALIDATION_SQL})),
clean AS (SELECT * FROM all_records EXCEPT SELECT * EXCLUDE (reason) FROM quarantined),
settled AS (WITH card_transactions AS (SELECT * FROM clean) SELECT * FROM ({H.SETTLED_TRANSACTIONS_SQL})),
alerted AS (WITH card_transactions AS (SELECT * FROM clean) SELECT * FROM ({H.CARD_USAGE_AUDIT_SQL}))
SELECT id, count(*) AS n_records,
       (SELECT count(*) FROM quarantined q WHERE q.id = r.id) AS n_quarantined,
       (SELECT status FROM settled s WHERE s.id = r.id) AS status,
       EXISTS (SELECT 1 FROM alerted a WHERE a.id = r.id) AS alerted
FROM all_records r GROUP BY id
"""
