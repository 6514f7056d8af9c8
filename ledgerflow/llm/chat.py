r"""Conversations as training text, proved by reading the text back.

A turn is written as ::

    ### role:
    text
    </turn>

The parser cuts at lines that are only ``</turn>``, reads the role from the first
line of each piece (percent-encoded, so it is always one word), and takes one
backslash from each run of backslashes before a control string. Text is written
as it is if the parser returns it unchanged; where it doesn't, a backslash is put
before each control string and the backslashes before it, which the parser undoes.
A conversation that still isn't read back as it was raises an error.

All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "\n</turn>\n"
CONTROL = r"(\\*(?:</turn>|### ))"


def _render(role: Column, body: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(":\n"), body, F.lit(END))


def unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"\\" + CONTROL, "$1")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: ``array<struct<role:string,text:string>>``."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, r"\A### ([^:\n]*):\n", 1)).alias("role"),
        unescape(F.regexp_replace(piece, r"\A### [^:\n]*:\n", "")).alias("text"),
    ))


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in the
    order of ``turn``, ties by role and text; a null role or text is empty, and
    rows with a null ``conv_id`` are one conversation. ``loss`` lists the start
    (from 1) and length, in code points, of the texts of the role ``learned``.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    conflict = parse(_render(F.col("role"), F.col("text"))) != source
    body = F.when(conflict, F.regexp_replace("text", CONTROL, r"\\$1")).otherwise(F.col("text"))
    written = rows.withColumn("body", body).withColumn("piece", _render(F.col("role"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.withColumns({
        "place": F.row_number().over(order),
        "end": F.sum(F.char_length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    size = F.char_length("body")
    span = F.when(F.col("role") == learned, F.struct(
        (F.col("end") - len(END) - size + 1).alias("start"), size.cast("long").alias("length")
    ))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece", "role", "text", span.alias("span")))).alias("all")
    )
    formatted = F.array_join(F.transform("all", lambda x: x["piece"]), "")
    joined = whole.select(
        "conv_id", formatted.alias("formatted"),
        F.transform("all", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("source"),
        F.filter(F.transform("all", lambda x: x["span"]), lambda s: s.isNotNull()).alias("loss"),
    )
    proved = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation is not read back as it was"))
    )
    return joined.select("conv_id", proved.alias("formatted"), "loss")


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    parts = F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"].cast("int"), s["length"].cast("int"))))
    return F.array_join(parts, "")
