"""Ranks of hosts against a plain PageRank. All links are made up."""

import random
from collections import defaultdict

import pytest

from ledgerflow.llm import host_trust


def plain_ranks(edges, seeds, rounds=400):
    out, total = defaultdict(float), sum(seeds.values())
    for source, _, n in edges:
        out[source] += n
    home = {host: weight / total for host, weight in seeds.items()}
    ranks = dict(home)
    for _ in range(rounds):
        moved = defaultdict(float, {host: 0.15 * rank for host, rank in home.items()})
        for source, target, n in edges:
            moved[target] += 0.85 * ranks.get(source, 0) * n / out[source]
        ranks = moved
    return {host: rank for host, rank in ranks.items() if rank}


@pytest.mark.parametrize("seed", range(2))
def test_ranks_equal_a_plain_pagerank(spark, seed):
    rng = random.Random(seed)
    kinds = {}
    for kind in ("trust", "distrust"):
        pairs = {(rng.randrange(30), rng.randrange(30)) for _ in range(50)}
        edges = [(f"h{a}", f"h{b}", rng.randrange(1, 5)) for a, b in sorted(pairs) if a != b]
        kinds[kind] = edges, {f"h{rng.randrange(30)}": rng.randrange(1, 9) for _ in range(3)}
    edges = spark.createDataFrame([(k, *e) for k, (own, _) in kinds.items() for e in own], "kind string, source string, target string, n long")
    seeds = spark.createDataFrame([(k, h, float(w)) for k, (_, own) in kinds.items() for h, w in own.items()], "kind string, host string, weight double")
    got = defaultdict(dict)
    for row in host_trust.spread(spark, edges, seeds).collect():
        got[row.kind][row.host] = row["rank"]
    for kind, (own, start) in kinds.items():
        assert got[kind] == pytest.approx(plain_ranks(own, start), rel=5e-3)


def test_null_urls_and_empty_tables(spark):
    schema = "page_id int, url string, html string"
    odd = spark.createDataFrame([(1, None, None), (2, "no host", ""), (None, "http://bad.net/", None), (2, "no host", "")], schema)
    got = host_trust.url_verdicts(spark, odd, ["com/"], ["net/"]).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "", "", None, "allow"), (2, "", "", None, "allow"), (2, "", "", None, "allow"), (None, "bad.net", "/", "net/", "block")], key=str)
    assert host_trust.url_verdicts(spark, spark.createDataFrame([], schema), ["com/"], ["net/"]).collect() == []
