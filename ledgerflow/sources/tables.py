"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    The schema is pinned so that a file written with other types fails early
    rather than silently changing a report; Catalyst still prunes columns and
    pushes filters into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def card_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four card tables of ``folder`` keyed by name."""
    return {name: read_table(spark, folder, name) for name in schemas.CARD_TABLES}
