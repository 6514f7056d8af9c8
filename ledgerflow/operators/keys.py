"""Per-key selection and lookups that stay safe when one key is hot.

``first_per_key`` uses ``row_number() == 1``: Spark plans a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key and a key holding a third of the rows does not land whole in one
task. ``checked_broadcast`` broadcasts a side only after counting it.
A single value computed from a whole table (a total, a latest date) is
attached with ``DataFrame.scalar()``: Spark runs it once as a scalar subquery
and inlines the value, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table broadcast on a counted size, in rows.
BROADCAST_MAX_ROWS = 100_000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order``; ``order`` must break ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def broadcast_within(df: DataFrame, n_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count ``n_rows`` is at
    most ``max_rows``; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if n_rows <= max_rows else df


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs one small job; beyond the bound the join falls back to a
    shuffle join (and adaptive execution may still broadcast it on measured
    size).
    """
    return broadcast_within(df, df.count(), max_rows)
