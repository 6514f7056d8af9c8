"""The main chain among competing blocks. All headers are made up."""

import random

import pytest

from helpers import assert_matches_sql
from ledgerflow.operators import chain
from ledgerflow.plans import block_reports
from table_access import duck

HEADER = "block_hash long, prev_hash long, block_height long, received_at timestamp_ntz"


def at(second):
    import datetime as dt

    return dt.datetime(2020, 1, 1) + dt.timedelta(seconds=second)


def hashes(spark, headers):
    return {r.block_hash for r in chain.main_chain(spark, spark.createDataFrame(headers, HEADER)).collect()}


def test_report_equals_a_walk_along_the_chain(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(block_reports.main_chain_fees(spark, folder), duck(folder), chain.MAIN_CHAIN_FEES_SQL)


def test_ties_at_the_tip(spark):
    trunk = [(1, 0, 10, at(0)), (2, 1, 11, at(5))]
    later_but_smaller = [(5, 2, 12, at(20)), (9, 2, 12, at(10))]
    assert hashes(spark, trunk + later_but_smaller) == {1, 2, 9}
    same_time = [(5, 1, 12, at(10)), (9, 2, 12, at(10))]
    # Block 5 names a parent two heights below, so its chain ends with itself.
    assert hashes(spark, trunk + same_time) == {5}
    assert hashes(spark, []) == set()


@pytest.mark.parametrize("seed", range(3))
def test_random_forks_and_gaps(spark, seed):
    rng = random.Random(seed)
    levels, headers = [[0]], []
    for height in range(1, 80):
        level = [height * 10 + i for i in range(rng.choice([1, 1, 2, 3]))]
        for block in level:
            parent = rng.choice(levels[-1]) if height != 30 or seed else -1
            headers.append((block, parent, height, at(rng.randrange(100))))
        levels.append(level)
    known = {h[0]: h for h in headers}
    block = min(headers, key=lambda h: (-h[2], h[3], h[0]))[0]
    want = set()
    while block in known:
        want.add(block)
        block = known[block][1]
    assert hashes(spark, headers) == want
