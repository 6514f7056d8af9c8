"""Where the tests find the tables, and the tables as DuckDB views."""

import os

TABLES = (
    "card", "card_instance", "card_instance_shipping", "card_transactions",
    "rate_snapshots", "block_pages", "page_blocks", "block_headers", "card_status_changes",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
