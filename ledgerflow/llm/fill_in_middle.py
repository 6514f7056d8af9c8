"""Texts rearranged so that a model learns to fill in the middle.

A text is cut into units (lines, unless another pattern is given) and, at two
places drawn from its id, into prefix, middle and suffix. The middle then goes to
the end, behind marks that let the text be put together again.

One match of ``(unit)*`` over the whole text keeps the end of every repetition, so
the number of units and both cuts are read from it without a loop.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four integers below 2**32 from the SHA-256 of ``<seed>:<id>``; a null id is
    written as nothing."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def cuts(text: Column, first: Column, second: Column, unit: str = LINE) -> Column:
    """``n``, the units of a text, and the code points before the middle and before
    the suffix (``middle_at``, ``suffix_at``).

    The cuts lie after ``first % (n + 1)`` and ``second % (n + 1)`` units, the
    smaller one first. Text behind the last unit that matches stays in the suffix.
    """
    # Possessive: a unit that has matched is never tried again in another way.
    units = regex.compile(f"({unit})*+(?s:.*)")

    @F.arrow_udf("struct<n:long,middle_at:int,suffix_at:int>")
    def cut(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        found = []
        for text, h, k in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
            ends = units.fullmatch(text.as_py() or "").ends(1)
            low, high = sorted((h % (len(ends) + 1), k % (len(ends) + 1)))
            found.append((len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0))
        return pa.StructArray.from_arrays(
            [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
            ["n", "middle_at", "suffix_at"],
        )

    return cut(text, first, second)


def fill_in_middle(
    text: Column, doc_id: Column, unit: str = LINE, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7
) -> Column:
    """``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of a text.

    ``form`` is ``psm`` (prefix, suffix, middle) or, for ``suffix_first_percent`` of
    the texts, ``spm``. It is ``plain``, with the text itself as output and null
    lengths, for empty and null texts, for texts that contain a mark, and for all
    but ``percent`` of the others.
    """
    text = F.coalesce(text, F.lit(""))
    first, second, chosen, order = draws(doc_id, seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (chosen % 100 >= percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    )

    def arranged(x: Column) -> Column:
        middle_chars = x["cut"]["suffix_at"] - x["cut"]["middle_at"]
        prefix = F.substring(text, F.lit(1), x["cut"]["middle_at"])
        middle = F.substring(text, x["cut"]["middle_at"] + 1, middle_chars)
        suffix = F.substring(text, x["cut"]["suffix_at"] + 1, F.char_length(text))
        plain = x["form"] == "plain"
        return F.struct(
            x["cut"]["n"].alias("n"), x["form"].alias("form"),
            F.when(~plain, x["cut"]["middle_at"].cast("long")).alias("prefix_chars"),
            F.when(~plain, middle_chars.cast("long")).alias("middle_chars"),
            F.when(plain, text)
            .when(x["form"] == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"),
        )

    # One element, so that each part is worked out once and used several times.
    once = F.array(F.struct(cuts(text, first, second, unit).alias("cut"), form.alias("form")))
    return F.get(F.transform(once, arranged), 0)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""

    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return rest if end is None else F.substring_index(rest, end, 1)

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
