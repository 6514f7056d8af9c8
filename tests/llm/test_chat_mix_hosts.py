"""Chat formatting, source mixing, host trust and syncmers. All rows are made up."""

import bisect
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import chat, host_trust, mixing, syncmers


def test_conversations_are_read_back_whatever_they_contain(spark):
    texts = ["hi", "", None, "</turn>", "\n</turn>\n", "a\\</turn>\\", "### user:\nx", "\\\\### a: </turn>", "end\\", "#### $1 \\1"]
    rows = [(c, i, role, t) for c in (1, None) for i, t in enumerate(texts) for role in ("user", "assistant", "odd: %\n", None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    done = chat.format_conversations(turns).select(
        "conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    for row in done.collect():
        own = sorted((i, r or "", t or "") for c, i, r, t in rows if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [(r, t) for _, r, t in own]
        assert row.learned == "".join(t for _, r, t in own if r == "assistant")


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("web", "en", 1000), ("web", "de", 100), ("books", "en", 1000), ("books", "de", 1000)], "l0 string, l1 string, tokens long")
    got = mixing.budgets(leaves, {("web",): 0.5, ("books",): 0.5}, F.lit(1000.0), 1).collect()
    assert {(r.l0, r.l1): round(r.budget) for r in got} == {
        ("web", "en"): 400, ("web", "de"): 100, ("books", "en"): 250, ("books", "de"): 250}


def test_mix_meets_its_budgets_and_never_exceeds_the_passes(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    got = mixing.mix(spark, rows, [F.col("source")], F.lit(10), {("a",): 3.0, ("b",): 1.0}, share=0.9, epochs=2, seed=1)
    sizes = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(sizes["a"] - 2000) <= 1 and abs(sizes["b"] - 700) <= 1
    assert got.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_url_parts_and_longest_rule(spark):
    urls = [None, "no url", "http://A.Example.com/EN/x?q", "https://example.com/en/1#a", "http://www.example.com/en/", "http://b.net", "x://B.net/fr/?"]
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/fr/"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string").select(
        "i", host_trust.url_host(F.col("url")).alias("host"), host_trust.url_path(F.col("url")).alias("path"))
    got = rows.withColumn("rule", host_trust.rule_of(F.col("host"), F.col("path"), rules)).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("", "", None), ("", "", None), ("a.example.com", "/EN/x", "com/"), ("example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/", "www.example.com/en/"), ("b.net", "", None), ("b.net", "/fr/", "net/fr/")]


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    links = [("good.com", "fine.org"), ("shady.org", "bad.net"), ("fine.org", "good.com")]
    hosts = ["good.com", "fine.org", "shady.org", "bad.net", "alone.org"]
    html = {a: f'<a href="http://{b}/">x</a>' for a, b in links}
    pages = spark.createDataFrame([(i, f"http://{h}/", html.get(h)) for i, h in enumerate(hosts)], "page_id int, url string, html string")
    got = {r.host: r.verdict for r in host_trust.url_verdicts(spark, pages, ["com/"], ["net/"]).collect()}
    assert got == {"good.com": "allow", "fine.org": "allow", "shady.org": "block", "bad.net": "block", "alone.org": "allow"}


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [*(f"h{i}.org" for i in range(18)), "bad.net"]
    pages = spark.createDataFrame(
        [(i, f"http://{a}/", f'<a href="http://{b}/">x</a>') for i, (a, b) in enumerate(zip(hosts, [*hosts[1:], "bad.net"]))],
        "page_id int, url string, html string")
    got = host_trust.url_verdicts(spark, pages, ["com/"], ["net/"]).collect()
    assert len(got) == len(hosts) and {r.verdict for r in got} == {"block"}


def test_anchors_do_not_depend_on_their_surroundings(spark):
    words = [f"w{i * 37 % 101}" for i in range(80)]
    row = spark.range(1).select(
        syncmers.anchors(F.lit(" ".join(words))).alias("a"), syncmers.anchors(F.lit("new start\n" + " ".join(words))).alias("b"),
        syncmers.anchors(F.lit(None).cast("string")).alias("none"), syncmers.anchors(F.lit("two words")).alias("short")).first()
    moved = {(x.place + 2, x.anchor) for x in row.a}
    assert row.a and moved <= {tuple(x) for x in row.b}
    assert row.none == [] and len(row.short) == 1


def test_likeness_counts_anchors_that_match_in_order(spark):
    rng = random.Random(3)

    def passage(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    shared, one, two = passage(100), passage(5000), passage(5000)
    half, other = passage(400), passage(400)
    pairs = {
        "shared passage": (one + shared + one[::-1], two[:300] + shared + two[300:]), "swapped halves": (half + other, other + half),
        "insertion": (half + other, half + ["new"] + other), "repeats": (half * 3, half * 2), "nothing": (half, other), "empty": ([], []),
    }
    rows = spark.createDataFrame([(name, " ".join(a), " ".join(b)) for name, (a, b) in pairs.items()], "name string, a string, b string")
    prints = rows.select("name", *(syncmers.fingerprint(F.col(x)).alias(x) for x in "ab"))
    got = {r.name: r for r in prints.select("*", syncmers.likeness(F.col("a"), F.col("b")).alias("like")).collect()}

    def expected(a, b):
        # Longest series of n-th occurrences that ascends in both.
        def numbered(prints):
            seen = Counter()
            for x in prints:
                seen[x & 0xFFFFFFFF] += 1
                yield x & 0xFFFFFFFF, seen[x & 0xFFFFFFFF]

        at, tails = {x: i for i, x in enumerate(numbered(b))}, []
        for x in numbered(a):
            if x in at:
                i = bisect.bisect_left(tails, at[x])
                tails[i:i + 1] = [at[x]]
        return len(tails) / (len(a) + len(b) - len(tails)) if a != b else 1

    for row in got.values():
        assert abs(row.like - expected(row.a, row.b)) < 1e-12
    assert 0 < got["shared passage"].like < 0.01 and 0.3 < got["swapped halves"].like < 0.4
    assert got["insertion"].like > 0.98 and got["nothing"].like == 0 and got["empty"].like == 1
