"""Block-page jobs against DuckDB SQL and against a plain-Python model."""

import math
import os
from collections import defaultdict

import pytest

import page_model as model
from table_access import data_dir, duck
from helpers import assert_matches_sql, assert_same_rows, rows_of_spark
from ledgerflow.operators import pages as P
from ledgerflow.plans import block_reports as BR

FOLDERS = ["sf0.1", "odd"]

SQL_CASES = [
    (BR.page_rejects, P.PAGE_REJECTS_SQL),
    (BR.accepted_pages, P.ACCEPTED_PAGES_SQL),
    (BR.page_fee_stats, P.PAGE_FEE_STATS_SQL),
    (BR.block_completeness, P.BLOCK_COMPLETENESS_SQL),
    (BR.block_page_gaps, P.BLOCK_PAGE_GAPS_SQL),
    (BR.delivered_count_check, P.DELIVERED_COUNT_CHECK_SQL),
    (BR.page_content_conflicts, P.PAGE_CONTENT_CONFLICTS_SQL),
    (BR.repeated_transactions_across_pages, P.REPEATED_TRANSACTIONS_ACROSS_PAGES_SQL),
    (BR.block_fee_stats, P.BLOCK_FEE_STATS_SQL),
    (BR.hourly_fee_windows, P.HOURLY_FEE_WINDOWS_SQL),
    (BR.page_arrival_delays, P.PAGE_ARRIVAL_DELAYS_SQL),
    (BR.block_fetch_spans, P.BLOCK_FETCH_SPANS_SQL),
]


def folder_of(name):
    return os.path.join(data_dir(), name)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_page_job_matches_sql(spark, job, sql, folder_name):
    folder = folder_of(folder_name)
    assert_matches_sql(job(spark, folder), duck(folder), sql, job.__name__)


@pytest.fixture(scope="module", params=FOLDERS)
def model_case(request):
    folder = folder_of(request.param)
    pages = model.load_pages(folder)
    return folder, pages, model.normalized(pages)


def test_normalize_matches_model(spark, model_case):
    folder, _, rows = model_case
    assert_same_rows(rows_of_spark(BR.normalize_block_transactions(spark, folder)), rows, "normalize")


def test_address_validity_matches_model(spark, model_case):
    folder, pages, _ = model_case
    assert_same_rows(rows_of_spark(BR.address_validity(spark, folder)), model.address_validity(pages), "validity")


def test_invalid_address_share_matches_model(spark, model_case):
    folder, pages, _ = model_case
    assert_same_rows(
        rows_of_spark(BR.invalid_address_share(spark, folder)), model.invalid_address_share(pages), "share"
    )


def test_occurrence_counts_and_top_addresses(spark, model_case):
    folder, _, rows = model_case
    expected = model.occurrence_counts(rows)
    assert_same_rows(rows_of_spark(BR.address_occurrence_counts(spark, folder)), expected, "occurrences")
    top = sorted(expected, key=lambda r: (-r[3], r[0].encode()))[:20]
    want = [(i + 1, r[0], r[3]) for i, r in enumerate(top)]
    got = sorted(rows_of_spark(BR.top_addresses(spark, folder)))
    assert got == want


def test_first_seen_matches_model(spark, model_case):
    folder, _, rows = model_case
    assert_same_rows(rows_of_spark(BR.address_first_seen(spark, folder)), model.first_seen(rows), "first_seen")


def test_clusters_match_union_find(spark, model_case):
    folder, _, rows = model_case
    assert_same_rows(rows_of_spark(BR.address_clusters(spark, folder)), model.clusters(rows), "clusters")


def test_reachability_matches_bfs(spark, model_case):
    folder, _, rows = model_case
    counts = model.occurrence_counts(rows)
    seed = sorted(counts, key=lambda r: (-r[1], r[0].encode()))[0][0]
    got = rows_of_spark(BR.address_reachability(spark, folder))
    assert_same_rows(got, model.reachability(rows, seed), "reachability")


def test_distinct_addresses_within_bound(spark, model_case):
    folder, _, rows = model_case
    exact, n_txs = defaultdict(set), defaultdict(int)
    for r in rows:
        n_txs[r[0]] += 1
        exact[r[0]].update(r[6] + r[7])
    got = rows_of_spark(BR.block_distinct_addresses_approx(spark, folder))
    assert {r[0] for r in got} == set(n_txs)
    for h, n, approx in got:
        assert n == n_txs[h]
        e = len(exact[h])
        assert abs(approx - e) <= (2 if e < 40 else 0.05 * e), (h, approx, e)


def _rank_ok(sample, q, value):
    s = sorted(sample)
    n = len(s)
    lo = max(1, math.ceil((q - 0.01) * n))
    hi = max(1, math.ceil((q + 0.01) * n))
    return any(s[r - 1] == value for r in range(lo, min(hi, n) + 1))


def test_fee_quantiles_within_rank_bound(spark, model_case):
    folder, _, rows = model_case
    fees = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            fees[r[0]].append(r[3])
    got = rows_of_spark(BR.block_fee_quantiles_approx(spark, folder))
    assert {r[0] for r in got} == set(fees)
    for h, n, p50, p90 in got:
        assert n == len(fees[h])
        assert _rank_ok(fees[h], 0.5, p50) and _rank_ok(fees[h], 0.9, p90)


def test_strict_rejects_fail(spark):
    folder = folder_of("odd")
    from ledgerflow.sources.tables import read_table

    with pytest.raises(Exception, match="rejected page"):
        P.page_rejects(read_table(spark, folder, "block_pages"), strict=True).collect()
