"""Fill-in-middle texts against a plain version. All texts are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerflow.llm.fill_in_middle import fill_in_middle, restore

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "a\nb\nc\n", "x <P> y\nz", "ends <M>", "é\n漢字\n😀 tail",
    "windows\r\nlines\r\n", "same\nsame\nsame\nsame", "<p>\n<s>\n", "word " * 50_000, "n\n" * 50_000,
]


def plain(doc_id, text, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_put_together_again(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)] + [(None, "no\nid\n"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent, suffix_first in ((100, 50), (60, 0), (100, 100)):
        made = fill_in_middle(F.col("text"), F.col("doc_id"), percent=percent, suffix_first_percent=suffix_first)
        got = docs.select("doc_id", "text", made.alias("x")).select(
            "*", restore(F.col("x.output"), F.col("x.form")).alias("restored")
        ).collect()
        assert len(got) == len(rows)
        for row in got:
            assert tuple(row.x) == plain(row.doc_id, row.text, percent, suffix_first)
            assert row.restored == (row.text or "")


def test_other_units_leave_what_they_do_not_cover_in_the_suffix(spark):
    docs = spark.createDataFrame([(i, "def a\ndef b\n# end") for i in range(20)], "doc_id long, text string")
    made = fill_in_middle(F.col("text"), F.col("doc_id"), unit=r"def [^\n]*\n")
    got = docs.select(made.alias("x")).select("x.*", restore(F.col("x.output"), F.col("x.form")).alias("restored")).collect()
    assert {r.n for r in got} == {2} and {r.restored for r in got} == {"def a\ndef b\n# end"}
    assert all(r.prefix_chars + r.middle_chars <= 12 for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fill_in_middle(F.col("text"), F.col("doc_id"))).collect() == []
