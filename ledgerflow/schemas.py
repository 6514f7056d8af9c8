"""Declared schemas of every input table.

Reading with a declared schema skips inference, pins the types the reports
rely on, and lets Parquet, CSV and JSON sources produce identical frames.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

CARD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("creation_date", TS),
    T.StructField("status", T.StringType()),
])

CARD_INSTANCE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("creation_date", TS),
    T.StructField("activation_date", TS),
    T.StructField("deactivation_date", TS),
    T.StructField("status", T.StringType()),
    T.StructField("deactivation_reason", T.StringType()),
])

CARD_STATUS_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("card_instance_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", TS),
])

CARD_INSTANCE_SHIPPING = T.StructType([
    T.StructField("card_instance_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("creation_date", TS),
])

CARD_TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("tx_date", TS),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("transaction_currency", T.StringType()),
])

RATE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", TS),
    T.StructField("base", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Body of one exchange-rate reply: units of each symbol per 1 USD.
RATE_BODY = T.StructType([
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("base", T.StringType()),
    T.StructField("date", T.StringType()),
])

BLOCK_TX = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("block_time", T.LongType()),
    T.StructField("fee", T.LongType()),
    T.StructField("outputs_value", T.LongType()),
    T.StructField("inputs", T.ArrayType(T.StructType([
        T.StructField("prev_addresses", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("outputs", T.ArrayType(T.StructType([
        T.StructField("addresses", T.ArrayType(T.StringType())),
    ]))),
])

# Page numbers are text in replies ("3", "03", " 3"); they are parsed later.
PAGE_BODY = T.StructType([
    T.StructField("page", T.StringType()),
    T.StructField("page_total", T.StringType()),
    T.StructField("list", T.ArrayType(BLOCK_TX)),
])

BLOCK_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("received_at", TS),
    T.StructField("requested_page", T.IntegerType()),
    T.StructField("data", PAGE_BODY),
])

# Which block each fetched page came from, and the header of every block received.
# Hashes are shortened to integers.
PAGE_BLOCKS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("block_hash", T.LongType()),
])

BLOCK_HEADERS = T.StructType([
    T.StructField("block_hash", T.LongType()),
    T.StructField("prev_hash", T.LongType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("received_at", TS),
])

TABLES = {
    "card": CARD,
    "card_instance": CARD_INSTANCE,
    "card_status_changes": CARD_STATUS_CHANGES,
    "card_instance_shipping": CARD_INSTANCE_SHIPPING,
    "card_transactions": CARD_TRANSACTIONS,
    "rate_snapshots": RATE_SNAPSHOTS,
    "block_pages": BLOCK_PAGES,
    "page_blocks": PAGE_BLOCKS,
    "block_headers": BLOCK_HEADERS,
}

CARD_TABLES = ("card", "card_instance", "card_instance_shipping", "card_transactions")
