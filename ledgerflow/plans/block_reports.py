"""Runnable block-page jobs: each reads ``block_pages`` of ``folder``.

Jobs that must store their output (normalized records, rejects, fee
statistics) write Parquet under ``out_dir``, by default a fresh folder under
the shared checkpoint root, and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import addresses as A
from ledgerflow.operators import chain
from ledgerflow.operators import pages as P
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "block_pages")


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return P.kept_pages(_pages(spark, folder))


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalize_transactions(_kept(spark, folder))


def _stored_addresses(spark: SparkSession, folder: str, purpose: str) -> DataFrame:
    """The valid addresses of every transaction, written once: the graph jobs
    read them in each step, and addresses are validated a single time."""
    path = f"{new_work_dir(spark, purpose)}/transactions"
    _normalized(spark, folder).select(
        *A.ROW_KEY, "block_time", "input_addresses", "output_addresses"
    ).write.parquet(path)
    return spark.read.parquet(path)


def page_rejects(
    spark: SparkSession, folder: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Fetched pages failing the page checks, with the first failed reason,
    written to a rejects table. With ``strict`` the job fails on the first
    bad page instead."""
    out = out_dir or new_work_dir(spark, "page_rejects")
    P.page_rejects(_pages(spark, folder), strict=strict).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def accepted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each (block height, page) once: the earliest accepted fetch."""
    return P.accepted_pages(_pages(spark, folder))


def normalize_block_transactions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean transaction records of kept pages, with rejected pages quarantined.

    Writes ``rejects`` and ``transactions`` under ``out_dir`` and returns the
    stored transactions.
    """
    out = out_dir or new_work_dir(spark, "normalize_block_transactions")
    pages = _pages(spark, folder)
    P.page_rejects(pages).write.parquet(f"{out}/rejects")
    P.normalize_block_transactions(pages).write.parquet(f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


def page_fee_stats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One fee statistics row per kept page, written to a statistics table."""
    out = out_dir or new_work_dir(spark, "page_fee_stats")
    P.kept_page_fee_stats(_pages(spark, folder)).write.parquet(f"{out}/page_fee_stats")
    return spark.read.parquet(f"{out}/page_fee_stats")


def page_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from block time to the first arrival of each kept page."""
    return P.page_arrival_delays(P.kept_page_figures(_pages(spark, folder)))


def block_fetch_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: first and last kept page arrival and the seconds between."""
    return P.block_fetch_spans(_kept(spark, folder))


def block_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: whether all its pages have been delivered."""
    return P.block_completeness(_kept(spark, folder))


def block_page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per incomplete block: the page numbers that never arrived."""
    return P.block_page_gaps(_kept(spark, folder))


def delivered_count_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per kept page: transactions sent versus rows in the written normalized table."""
    stored = normalize_block_transactions(spark, folder, out_dir)
    return P.delivered_count_check(P.kept_page_figures(_pages(spark, folder)), stored)


def page_content_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages delivered more than once with different transactions."""
    return P.page_content_conflicts(_pages(spark, folder))


def repeated_transactions_across_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction hashes delivered in more than one position."""
    return P.repeated_transactions_across_pages(_kept(spark, folder))


def block_fee_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fee statistics per block over its delivered transactions."""
    return P.block_fee_stats(_normalized(spark, folder))


def main_chain_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Fees per delivered block, main chain told from blocks that were given up."""
    return chain.main_chain_fees(
        spark, _pages(spark, folder), read_table(spark, folder, "page_blocks"), read_table(spark, folder, "block_headers")
    )


def block_fee_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile fee per block."""
    return P.block_fee_quantiles(_normalized(spark, folder))


def hourly_fee_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fee totals per one-hour window of block time (batch form)."""
    return P.hourly_fee_windows(_normalized(spark, folder))


def address_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct address of kept pages, its validity and occurrences."""
    return A.address_validity(_kept(spark, folder))


def invalid_address_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: address entries failing Base58Check and their share."""
    return A.invalid_address_share(_kept(spark, folder))


def address_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid address: transactions as input, as output, either, and blocks."""
    return A.address_occurrence_counts(_normalized(spark, folder))


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty valid addresses in the most transactions."""
    return A.top_addresses(_normalized(spark, folder))


def block_distinct_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct valid addresses per block."""
    return A.block_distinct_addresses_approx(_normalized(spark, folder))


def address_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First block (and its time) in which each valid address appears (batch form)."""
    return A.address_first_seen(_normalized(spark, folder))


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Common-input clusters of valid addresses."""
    return A.address_clusters(spark, _stored_addresses(spark, folder, "address_clusters"))


def owner_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Who pays whom: payments between clusters of addresses spent together."""
    normalized = _stored_addresses(spark, folder, "owner_payments")
    return A.owner_payments(normalized, A.address_clusters(spark, normalized))


def address_reachability(spark: SparkSession, folder: str, seed: str | None = None) -> DataFrame:
    """Addresses reachable within four hops from ``seed`` (default: the
    address that is an input of the most transactions)."""
    normalized = _stored_addresses(spark, folder, "address_reachability")
    if seed is None:
        seed = A.busiest_input_address(normalized)
    if seed is None:
        return spark.createDataFrame([], "address string, hops int")
    return A.address_reachability(spark, normalized, seed)


def fee_anomaly_pages(
    spark: SparkSession, folder: str, lookback_blocks: int = 6, threshold: float = 3.0,
) -> DataFrame:
    """Kept pages whose mean fee deviates strongly from recent pages.

    The baseline of a page is every kept page of the ``lookback_blocks`` blocks
    delivered before its own, whatever their heights: the mean and standard
    deviation of the per-page mean fees. A page is flagged when its mean lies more
    than ``threshold`` standard deviations from the baseline mean; if all baseline
    pages agree, any other mean is flagged, with a NULL ``z_score``. Only the pages
    of the first block have no baseline. The trailing window runs over one row of
    sums per block, not over pages.
    """
    stats = P.kept_page_fee_stats(_pages(spark, folder))
    baselines = P.fee_baselines(P.block_fee_sums(stats), lookback_blocks)
    return P.fee_anomalies(stats, baselines, threshold)
