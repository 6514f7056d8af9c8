"""Connected components of small graphs against a union of sets. Edges are made up."""

import random

from ledgerflow.operators.graph import connected_components


def test_random_graphs_and_a_chain_with_two_parents(spark):
    rng = random.Random(3)
    graphs = [[(1, 5), (3, 5), (3, 6), (2, 6)], [(rng.randrange(30), rng.randrange(30)) for _ in range(25)]]
    for edges in graphs:
        group = {n: n for e in edges for n in e}
        for _ in group:
            for a, b in edges:
                group[a] = group[b] = min(group[a], group[b])
        nodes = spark.createDataFrame([(n,) for n in group], "node int")
        got = connected_components(spark, nodes, spark.createDataFrame(edges, "child int, parent int")).collect()
        assert {r.node: r.component for r in got} == group and len(got) == len(group)
