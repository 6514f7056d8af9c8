"""Block pages delivered as JSON lines.

Each line is ``{fetch_id, received_at, requested_page, data}``. Page numbers
come as JSON numbers or as strings (``3``, ``"03"``, ``" 3"``); the declared
schema reads both as text, which is parsed afterwards. Unknown fields are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.columns import parse_int_text

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_block_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Fetched pages from JSON lines at ``path``, with the declared page schema."""
    return (
        spark.read.schema(schemas.BLOCK_PAGES)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def page_headers(pages: DataFrame) -> DataFrame:
    """Per fetch: page number and page total as integers (NULL when missing or
    not an integer) and the list length (NULL when there is no list)."""
    lst = F.col("data.list")
    return pages.select(
        "fetch_id",
        parse_int_text(F.col("data.page")).alias("page"),
        parse_int_text(F.col("data.page_total")).alias("page_total"),
        F.when(lst.isNotNull(), F.size(lst)).alias("n_txs"),
    )


# Reference SQL (DuckDB, tables as views under their names): the page headers
# of every fetch, whichever way the page numbers were written.

BLOCK_PAGE_HEADERS_SQL = r"""
SELECT fetch_id,
       CASE WHEN regexp_full_match(trim(data.page), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(data.page) AS INTEGER) END AS page,
       CASE WHEN regexp_full_match(trim(data.page_total), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(data.page_total) AS INTEGER) END AS page_total,
       CAST(len(data.list) AS INTEGER) AS n_txs
FROM block_pages
"""
