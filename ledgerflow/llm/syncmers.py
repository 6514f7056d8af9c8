"""Document fingerprints from closed syncmers.

A run of ``k`` words is chosen if the smallest of its words' hashes stands at its
first or last place. The choice looks at nothing outside the run, so a passage
has the same anchors wherever it stands, and an edit changes only those that it
touches. A fingerprint keeps all anchors of a text with the places of their first
words. Two texts are as alike as the longest series of common anchors that stand
in the same order in both: a short passage shared by long texts counts, and so
does the order of passages.

All of it is Spark SQL expressions. ``transform(array(x), x -> ...)`` names an
intermediate result: an expression used inside a lambda would otherwise be
evaluated again for each element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def anchors(text: Column, k: int = 4) -> Column:
    """Closed syncmers of a text: ``array<struct<place:int,anchor:int>>``.

    Words are runs without ASCII white space. A text of fewer than ``k`` words is a
    single anchor, one without words, or null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")

    def chosen(h: Column) -> Column:
        def at(i: Column, j: int) -> Column:
            return F.get(h, i + j)

        def closed(i: Column) -> Column:
            first, last = F.lit(True), F.lit(True)
            for j in range(1, k):
                first = first & (at(i, 0) <= at(i, j))
            for j in range(1, k - 1):
                last = last & (at(i, k - 1) <= at(i, j))
            return first | (last & (at(i, k - 1) <= at(i, 0)))

        runs = F.filter(F.sequence(F.lit(0), F.size(h) - k), closed)
        found = F.transform(runs, lambda i: F.struct(i.alias("place"), F.hash(*[at(i, j) for j in range(k)]).alias("anchor")))
        whole = F.array(F.struct(F.lit(0).alias("place"), F.hash(h).alias("anchor")))
        return F.when(F.size(h) >= k, found).when(F.size(h) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), chosen)


def fingerprint(text: Column, k: int = 4) -> Column:
    """All anchors of a text in order, as ``array<bigint>``: the place in the upper
    32 bits, the anchor in the lower."""
    return F.transform(
        anchors(text, k),
        lambda a: F.shiftleft(a["place"].cast("long"), 32).bitwiseOR(_low(a["anchor"].cast("long"))),
    )


def as_text(prints: Column) -> Column:
    """A fingerprint as text: sixteen hexadecimal digits an anchor."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _low(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0xFFFFFFFF))


def _none() -> Column:
    return F.array().cast("array<bigint>")


def _starts(values: Column, follows) -> Column:
    """Indexes of the values that don't continue the run of the value before."""
    found = F.transform(values, lambda x, i: F.when((i > 0) & follows(F.get(values, i - 1), x), None).otherwise(i))
    return F.filter(found, lambda i: i.isNotNull())


def _matches(a: Column, b: Column) -> Column:
    """Places of common anchors, in ``b`` (upper 32 bits) and ``a``; the n-th
    occurrence of an anchor in one matches the n-th in the other."""

    def keyed(prints: Column, side: int) -> Column:
        # Anchor, side and place from the highest bits to the lowest.
        return F.transform(
            prints, lambda x: F.shiftleft(x, 32).bitwiseOR(F.shiftrightunsigned(x, 32)).bitwiseOR(F.lit(side << 31))
        )

    def paired(both: Column) -> Column:
        def group(i: Column) -> Column:
            return F.shiftright(F.get(both, i), 31)

        def place(i: Column) -> Column:
            return F.get(both, i).bitwiseAND(F.lit(0x7FFFFFFF))

        def of(starts: Column) -> Column:
            def pairs(start: Column, j: Column) -> Column:
                middle = F.get(starts, j + 1)
                number = F.least(middle - start, F.coalesce(F.get(starts, j + 2), F.size(both)) - middle)
                common = (group(start).bitwiseAND(F.lit(1)) == 0) & (group(middle) == group(start) + 1)
                return F.when(common, F.transform(
                    F.sequence(F.lit(0), number - 1),
                    lambda n: F.shiftleft(place(middle + n), 32).bitwiseOR(place(start + n)),
                )).otherwise(_none())

            return F.flatten(F.transform(starts, pairs))

        return _let(_starts(both, lambda x, y: F.shiftright(x, 31) == F.shiftright(y, 31)), of)

    return _let(F.sort_array(F.concat(keyed(a, 0), keyed(b, 1))), paired)


def _in_order(matches: Column) -> Column:
    """Length of the longest series of matches that ascends in both texts.

    Matches that follow each other directly in both texts belong to such a series
    together or not at all, so only whole runs of them are chained.
    """
    # Place in the first text and rank in the second, by place in the first.
    ranked = F.sort_array(F.transform(F.sort_array(matches), lambda x, i: F.shiftleft(x, 32).bitwiseOR(i.cast("long"))))

    def chained(order: Column) -> Column:
        def of(starts: Column) -> Column:
            runs = F.transform(starts, lambda start, j: F.struct(
                _low(F.get(order, start)).alias("first"),
                (F.coalesce(F.get(starts, j + 1), F.size(order)) - start).cast("long").alias("length"),
            ))

            def extend(ends: Column, run: Column) -> Column:
                # Each end: length of a series, and the rank of its last match.
                before = F.array_max(F.filter(ends, lambda e: _low(e) < run["first"]))
                length = F.coalesce(F.shiftright(before, 32), F.lit(0)) + run["length"]
                end = F.shiftleft(length, 32).bitwiseOR(run["first"] + run["length"] - 1)
                return _let(end, lambda new: F.concat(
                    F.filter(ends, lambda e: (_low(e) < _low(new)) | (F.shiftright(e, 32) > F.shiftright(new, 32))),
                    F.array(new),
                ))

            return F.aggregate(runs, _none(), extend, lambda ends: F.coalesce(F.shiftright(F.array_max(ends), 32), F.lit(0)))

        return _let(_starts(order, lambda x, y: _low(x) + 1 == _low(y)), of)

    return _let(ranked, chained)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two fingerprints that match in the same order, 0 to
    1; equal ones, also two without anchors, have 1."""
    share = _let(_in_order(_matches(a, b)), lambda n: n / F.greatest(F.size(a) + F.size(b) - n, F.lit(1)))
    return F.when(a == b, F.lit(1.0)).otherwise(share)
