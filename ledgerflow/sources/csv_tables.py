"""Strict loading of a folder of card CSV files as named tables.

Every top-level ``*.csv`` file becomes a table named by its file stem. A large table
may be a folder of that name with part files, as Spark writes it. Files
have a header, commas, ``yyyy-MM-dd HH:mm:ss`` timestamps and empty fields
for NULL; columns may come in any order and are bound by header name, with
the declared types of the known tables (unknown columns stay strings).
Values are taken as written: surrounding spaces are kept (``'shipped '`` is
not ``'shipped'``).

Parsing is fail-fast: a row with the wrong number of fields, an unparsable
timestamp or an unparsable number fails the job instead of being dropped or
set to NULL. Spark parses lazily and prunes columns, so the load ends with
an aggregate that reads every column of every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.sources.files import list_dirs, list_files

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from the file's header line (reads only that line)."""
    return spark.read.option("header", True).csv(path).columns


def schema_for(header: list[str], declared: T.StructType | None) -> T.StructType:
    """The declared types in the file's own column order."""
    known = {f.name: f.dataType for f in declared.fields} if declared else {}
    return T.StructType([T.StructField(c, known.get(c, T.StringType())) for c in header])


def read_strict_csv(spark: SparkSession, path: str, declared: T.StructType | None) -> DataFrame:
    """One CSV file, or folder of part files, with types bound by header name, failing on malformed rows."""
    header = header_of(spark, path)
    df = (
        spark.read.schema(schema_for(header, declared))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    if declared is not None:
        order = [f.name for f in declared.fields if f.name in header]
        df = df.select(*order, *[c for c in header if c not in order])
    return df


def full_parse_count(df: DataFrame) -> DataFrame:
    """Row count that depends on every column value, so each row is parsed in
    full.

    A plain ``count`` lets Spark skip CSV parsing altogether, and a count of a
    never-NULL expression is folded to a plain count. Counting rows whose
    whole-row hash is at least the smallest long is always every row, but the
    optimizer cannot prove it, so the hash, and with it every column, must be
    computed.
    """
    row_hash = F.xxhash64(*df.columns)
    return df.agg(F.count_if(row_hash >= F.lit(-(2**63))).alias("n_rows"))


def load_csv_folder(
    spark: SparkSession, folder: str, declared: dict[str, T.StructType] | None = None
) -> DataFrame:
    """Register every top-level ``.csv`` file, or folder of part files, of ``folder`` as a temp view named
    by its stem (replacing an older view of that name) and return one row per
    table with its row count. Fails if any row of any file is malformed, before
    any view is replaced."""
    declared = schemas.TABLES if declared is None else declared
    tables, counts = {}, []
    parted = [f"{folder}/{name}" for name in list_dirs(spark, folder) if name.endswith(".csv")]
    for path in sorted(list_files(spark, folder, ".csv") + parted, key=os.path.basename):
        stem = os.path.splitext(os.path.basename(path))[0]
        df = read_strict_csv(spark, path, declared.get(stem))
        tables[stem] = df
        counts.append((stem, full_parse_count(df).first().n_rows))
    for stem, df in tables.items():
        df.createOrReplaceTempView(stem)
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# Reference SQL (DuckDB, tables as views under their names): the row counts a
# load of the four card tables written as CSV must report.

CARD_CSV_INGEST_SQL = """
SELECT 'card' AS table_name, count(*) AS n_rows FROM card
UNION ALL SELECT 'card_instance', count(*) FROM card_instance
UNION ALL SELECT 'card_instance_shipping', count(*) FROM card_instance_shipping
UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
"""
