"""Tables and derived tables by name.

Teams that keep reports as SQL text can register the input tables as views,
run each report's SQL and register its result under the report's name, so
later reports read earlier ones by name; Spark plans every report as one
query over the base tables (views are inlined, nothing is materialized).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.sources.tables import read_table


def register_tables(spark: SparkSession, folder: str, names=tuple(schemas.TABLES)) -> list[str]:
    """Register ``<folder>/<name>.parquet`` as view ``name`` for each name,
    with the declared schema; returns the names registered."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)


def run_named_query(spark: SparkSession, name: str, sql_text: str) -> DataFrame:
    """Run ``sql_text`` over the registered views and register the result as
    view ``name`` (replacing an older one)."""
    df = spark.sql(sql_text)
    df.createOrReplaceTempView(name)
    return df


def preview(spark: SparkSession, name: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of the view ``name``; which rows is not fixed."""
    return spark.table(name).limit(n)
