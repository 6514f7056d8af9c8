"""Block pages: checks, first-arrival deduplication, normalization, fee stats.

A page is one reply of the latest-block endpoint: ``data.page`` of
``data.page_total`` pages, with up to 50 transactions in ``data.list``. The
fetcher re-polls page 1, re-delivers pages hours later and sometimes gets a
bad reply. The jobs here

1. check each fetch and reject bad ones with a reason (:func:`page_checks`);
2. keep, per (block height, page), only the earliest accepted fetch
   (:func:`kept_pages`), so every page is processed once;
3. turn kept pages into one record per transaction, keeping only
   checksum-valid addresses (:func:`normalize_transactions`), or into
   per-page and per-block statistics.

Everything works on batch and streaming frames except where noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.base58check import keep_valid_addresses
from ledgerflow.functions.columns import parse_int_text
from ledgerflow.operators.keys import first_per_key

PAGE_KEY = ("block_height", "page")


def page_checks(pages: DataFrame) -> DataFrame:
    """Add parsed ``page``, ``page_total``, the page's ``block_height`` and
    ``reason``: the first failed check, or NULL for an accepted fetch.

    Checks in order: ``null_body``; ``bad_page_number`` (page or total not an
    integer after trimming); ``page_mismatch`` (page differs from the page
    requested); ``empty_page``; ``mixed_heights`` (a NULL height or two
    different heights in the list).
    """
    page = parse_int_text(F.col("data.page"))
    total = parse_int_text(F.col("data.page_total"))
    # Read by path, not element by element, so that the scan reads only heights.
    heights = F.col("data.list.block_height")
    mixed = F.exists(heights, lambda h: h.isNull()) | (F.size(F.array_distinct(heights)) > 1)
    reason = (
        F.when(F.col("data").isNull(), F.lit("null_body"))
        .when(page.isNull() | total.isNull(), F.lit("bad_page_number"))
        .when(page != F.col("requested_page"), F.lit("page_mismatch"))
        .when(heights.isNull() | (F.size(heights) == 0), F.lit("empty_page"))
        .when(mixed, F.lit("mixed_heights"))
    )
    return pages.select(
        "*",
        page.alias("page"),
        total.alias("page_total"),
        F.get(heights, 0).alias("block_height"),
        reason.alias("reason"),
    )


def page_rejects(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Rejected fetches with their reason.

    With ``strict``, the job fails at the first bad page instead: the check
    raises inside the scan, so no bad page is silently set aside.
    """
    checked = page_checks(pages)
    if strict:
        checked = checked.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("rejected page, fetch "), F.col("fetch_id").cast("string"),
                                       F.lit(": "), F.col("reason"))),
            ),
        )
    return checked.where(F.col("reason").isNotNull()).select("fetch_id", "received_at", "reason")


def accepted_fetches(pages: DataFrame) -> DataFrame:
    """Fetches passing every page check."""
    return page_checks(pages).where(F.col("reason").isNull()).drop("reason")


def kept_pages(pages: DataFrame) -> DataFrame:
    """The earliest accepted fetch (smallest ``fetch_id``) of each
    (block height, page), even when a later fetch carries other transactions.

    ``row_number() == 1`` plans a partial group limit before the shuffle, so
    a page re-polled many times costs one row per map task. Batch only; the
    streaming jobs keep the seen pages in checkpointed state instead.
    """
    return first_per_key(accepted_fetches(pages), PAGE_KEY, [F.col("fetch_id")])


def kept_page_figures(pages: DataFrame) -> DataFrame:
    """Kept pages with the number of their transactions, ``n_txs``, and the time of
    their block instead of the transactions: both are taken before the first arrival
    is chosen, so no transaction list is shuffled."""
    figures = accepted_fetches(pages).select(
        "block_height", "page", "fetch_id", "received_at", "page_total", F.size("data.list").alias("n_txs"),
        F.array_min("data.list.block_time").alias("block_time"),
    )
    return first_per_key(figures, PAGE_KEY, [F.col("fetch_id")])


def accepted_pages(pages: DataFrame) -> DataFrame:
    """One row per kept page: which fetch was kept and how many transactions."""
    return kept_page_figures(pages).drop("block_time")


def all_input_addresses(tx: Column) -> Column:
    """Addresses of all inputs of a transaction, in order; NULL lists and
    elements dropped."""
    nested = F.transform(
        F.coalesce(tx["inputs"], F.array()),
        lambda i: F.coalesce(i["prev_addresses"], F.array().cast("array<string>")),
    )
    return F.filter(F.flatten(nested), lambda a: a.isNotNull())


def all_output_addresses(tx: Column) -> Column:
    """Addresses of all outputs of a transaction, in order; NULL lists and
    elements dropped."""
    nested = F.transform(
        F.coalesce(tx["outputs"], F.array()),
        lambda o: F.coalesce(o["addresses"], F.array().cast("array<string>")),
    )
    return F.filter(F.flatten(nested), lambda a: a.isNotNull())


def page_transactions(kept: DataFrame) -> DataFrame:
    """One row per transaction of each kept page with its 0-based ``tx_index``."""
    return kept.select(
        "block_height", "page", "fetch_id",
        F.posexplode("data.list").alias("tx_index", "tx"),
    )


def normalize_transactions(kept: DataFrame) -> DataFrame:
    """Clean transaction records of kept pages.

    ``transaction_value`` = outputs value + fee. Address lists keep only
    valid addresses, in order, repeats included, as written. Identical
    transactions stay separate rows, told apart by ``(page, tx_index)``.
    Works on streaming frames too.
    """
    txs = page_transactions(kept)
    tx = F.col("tx")
    return txs.select(
        "block_height",
        "page",
        F.col("tx_index").cast("int").alias("tx_index"),
        tx["fee"].alias("fee"),
        tx["block_time"].alias("block_time"),
        F.try_add(tx["outputs_value"], tx["fee"]).alias("transaction_value"),
        keep_valid_addresses(all_input_addresses(tx)).alias("input_addresses"),
        keep_valid_addresses(all_output_addresses(tx)).alias("output_addresses"),
    )


def normalize_block_transactions(pages: DataFrame) -> DataFrame:
    """Batch form: check, keep first arrivals, normalize."""
    return normalize_transactions(kept_pages(pages))


def fee_columns(lst: Column) -> list[Column]:
    """``n``, ``total_fees`` (NULL when no fee is known) and ``avg_fee``
    (total / n rounded half to even) of one page's transaction list."""
    fees = lst["fee"]
    n = F.size(fees).cast("long")
    total = F.when(
        F.exists(fees, lambda fee: fee.isNotNull()),
        F.aggregate(fees, F.lit(0).cast("long"), lambda acc, fee: acc + F.coalesce(fee, F.lit(0).cast("long"))),
    )
    return [
        n.alias("n"),
        total.alias("total_fees"),
        F.bround(total / n, 0).cast("long").alias("avg_fee"),
    ]


def page_fee_stats(kept: DataFrame) -> DataFrame:
    """Per kept page: transaction count, total fee and mean fee rounded half
    to even. Computed from the page's own list: no shuffle."""
    return kept.select("block_height", "page", *fee_columns(F.col("data.list")))


def kept_page_fee_stats(pages: DataFrame) -> DataFrame:
    """:func:`page_fee_stats` straight from fetched pages: the figures are taken
    before the first arrival is chosen, so no transaction list is shuffled."""
    stats = accepted_fetches(pages).select("block_height", "page", "fetch_id", *fee_columns(F.col("data.list")))
    return first_per_key(stats, PAGE_KEY, [F.col("fetch_id")]).drop("fetch_id")


def block_fee_sums(stats: DataFrame) -> DataFrame:
    """Per block: how many pages have a mean fee, and the sums of these means and of
    their squares."""
    fee = F.col("avg_fee").cast("double")
    return stats.where(F.col("avg_fee").isNotNull()).groupBy("block_height").agg(
        F.count(F.lit(1)).alias("n_means"), F.sum(fee).alias("sum_means"), F.sum(fee ** 2).alias("sum_squares"),
    )


def fee_baselines(sums: DataFrame, lookback_blocks: int) -> DataFrame:
    """Per block: mean and deviation of the pages' mean fees in the blocks before it.
    The trailing window runs over one row of sums per block, not over pages."""
    recent = Window.orderBy("block_height").rowsBetween(-lookback_blocks, -1)
    n, total, squares = (F.sum(c).over(recent) for c in ("n_means", "sum_means", "sum_squares"))
    before = sums.select("block_height", n.alias("n"), total.alias("total"), squares.alias("squares")).where("n > 0")
    mean = F.col("total") / F.col("n")
    return before.select(
        "block_height", F.col("n").alias("baseline_pages"), mean.alias("baseline_mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - mean ** 2)).alias("baseline_std"),
    )


def fee_anomalies(stats: DataFrame, baselines: DataFrame, threshold: float) -> DataFrame:
    """Pages whose mean fee lies more than ``threshold`` deviations from the baseline
    of their block."""
    apart = F.col("avg_fee") - F.col("baseline_mean")
    return (
        stats.join(baselines, "block_height")
        .where(F.abs(apart) > threshold * F.col("baseline_std"))
        .select(
            "block_height", "page", "n", "avg_fee", "baseline_mean", "baseline_std", "baseline_pages",
            F.when(F.col("baseline_std") > 0, apart / F.col("baseline_std")).alias("z_score"),
        )
    )


def block_completeness(kept: DataFrame) -> DataFrame:
    """Per block: greatest page total, distinct kept pages within 1..total,
    missing pages and whether the block is complete.

    Kept pages are unique per (block, page). The block's total is a per-block
    aggregate joined back to its pages, so no block's page numbers are ever
    gathered into one list.
    """
    totals = kept.groupBy("block_height").agg(F.max("page_total").alias("page_total"))
    seen = (
        kept.select("block_height", "page")
        .join(totals, "block_height")
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("page_total")))
        .groupBy("block_height")
        .agg(F.count(F.lit(1)).cast("int").alias("pages_seen"))
    )
    pages_seen = F.coalesce("pages_seen", F.lit(0))
    return totals.join(seen, "block_height", "left").select(
        "block_height",
        "page_total",
        pages_seen.alias("pages_seen"),
        (F.col("page_total") - pages_seen).alias("missing_pages"),
        ((F.col("page_total") - pages_seen) == 0).alias("is_complete"),
    )


def block_page_gaps(kept: DataFrame) -> DataFrame:
    """Blocks with missing pages and exactly which page numbers never arrived.

    Candidate numbers 1..page_total of each incomplete block (bounded by the
    block's own page count) are anti-joined with the kept pages.
    """
    incomplete = block_completeness(kept).where(F.col("missing_pages") > 0)
    candidates = incomplete.select(
        "block_height", "page_total", F.explode(F.sequence(F.lit(1), F.col("page_total"))).alias("page")
    )
    missing = candidates.join(kept.select("block_height", "page"), list(PAGE_KEY), "left_anti")
    return missing.groupBy("block_height", "page_total").agg(
        F.array_sort(F.collect_list("page")).alias("missing")
    )


def delivered_count_check(figures: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per kept page (see :func:`kept_page_figures`): transactions sent versus rows
    found in the written normalized table."""
    sent = figures.select("block_height", "page", F.col("n_txs").cast("long").alias("n_sent"))
    received = normalized.groupBy("block_height", "page").agg(F.count(F.lit(1)).alias("n_received"))
    return (
        sent.join(received, list(PAGE_KEY), "left")
        .select(
            "block_height", "page", "n_sent",
            F.coalesce("n_received", F.lit(0)).alias("n_received"),
        )
        .withColumn("matched", F.col("n_sent") == F.col("n_received"))
    )


def page_content_conflicts(pages: DataFrame) -> DataFrame:
    """Pages delivered more than once with different transactions.

    A version is the ordered list of transaction hashes; ``kept_fetch_id`` is
    the copy the other jobs keep (the earliest).
    """
    versions = accepted_fetches(pages).select(
        "block_height", "page", "fetch_id",
        F.transform("data.list", lambda x: x["hash"]).alias("version"),
    )
    return (
        versions.groupBy("block_height", "page")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_distinct("version").alias("n_versions"),
            F.min("fetch_id").alias("kept_fetch_id"),
        )
        .where(F.col("n_versions") >= 2)
    )


def repeated_transactions_across_pages(kept: DataFrame) -> DataFrame:
    """Hashes delivered in more than one position across kept pages."""
    hashes = page_transactions(kept).select(
        "block_height", "page", F.col("tx")["hash"].alias("hash")
    ).where(F.col("hash").isNotNull())
    return (
        hashes.groupBy("hash")
        .agg(
            F.count(F.lit(1)).alias("n_occurrences"),
            F.count_distinct("block_height").alias("n_blocks"),
            F.min(F.struct("block_height", "page")).alias("_first"),
        )
        .where(F.col("n_occurrences") > 1)
        .select("hash", "n_occurrences", "n_blocks",
                F.col("_first.block_height").alias("first_height"),
                F.col("_first.page").alias("first_page"))
    )


def block_fee_stats(normalized: DataFrame) -> DataFrame:
    """Fee statistics per block over its normalized transactions."""
    return normalized.groupBy("block_height").agg(
        F.count_distinct("page").alias("n_pages"),
        F.count(F.lit(1)).alias("n_txs"),
        F.sum("fee").alias("total_fees"),
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
        F.avg("fee").alias("avg_fee"),
        F.sum("transaction_value").alias("total_value"),
    )


def block_fee_quantiles(normalized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile fee per block (rank error at
    most N / ``accuracy``), with the exact number of known fees."""
    return (
        normalized.where(F.col("fee").isNotNull())
        .groupBy("block_height")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("fee", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("block_height", "n", F.col("_q")[0].alias("fee_p50"), F.col("_q")[1].alias("fee_p90"))
    )


def hourly_fee_windows(normalized: DataFrame) -> DataFrame:
    """Fee totals per one-hour window of block time (UTC-aligned)."""
    return (
        normalized.where(F.col("block_time").isNotNull())
        .groupBy(F.window(F.timestamp_seconds("block_time"), "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_txs"),
            F.sum("fee").alias("total_fees"),
            F.avg("fee").alias("avg_fee"),
        )
        .select(F.col("w.start").alias("window_start"), "n_txs", "total_fees", "avg_fee")
    )


def page_arrival_delays(figures: DataFrame) -> DataFrame:
    """Per kept page (see :func:`kept_page_figures`): seconds from the block's time to the page's first arrival.

    Shows how far the fetcher runs behind the chain; a page re-delivered
    later does not count, only the kept (earliest) fetch. ``received_at`` has
    no zone and is read as UTC, like ``block_time`` (epoch seconds).
    """
    return figures.select(
        "block_height", "page", "fetch_id", "block_time", "received_at",
        (F.unix_timestamp("received_at") - F.col("block_time")).alias("delay_seconds"),
    )


def block_fetch_spans(kept: DataFrame) -> DataFrame:
    """Per block: when its first and last kept pages arrived, the seconds
    between, and how many pages were kept — how long a block takes to fetch."""
    return kept.groupBy("block_height").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).withColumn(
        "span_seconds", F.unix_timestamp("last_received") - F.unix_timestamp("first_received")
    )


# Reference SQL (DuckDB, tables as views under their names) stating what each
# page report returns; the tests compare the operators above with it.

CHECKED_PAGES_CTE = r"""
parsed AS (
    SELECT fetch_id, received_at, requested_page, data, data.list AS lst,
           CASE WHEN regexp_full_match(trim(data.page), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(data.page) AS INTEGER) END AS page,
           CASE WHEN regexp_full_match(trim(data.page_total), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(data.page_total) AS INTEGER) END AS page_total
    FROM block_pages
), checked AS (
    SELECT *, lst[1].block_height AS block_height, CASE
        WHEN data IS NULL THEN 'null_body'
        WHEN page IS NULL OR page_total IS NULL THEN 'bad_page_number'
        WHEN page <> requested_page THEN 'page_mismatch'
        WHEN lst IS NULL OR len(lst) = 0 THEN 'empty_page'
        WHEN list_bool_or(list_transform(lst, lambda x: x IS NULL OR x.block_height IS NULL))
             OR len(list_distinct(list_transform(lst, lambda x: x.block_height))) > 1 THEN 'mixed_heights'
    END AS reason
    FROM parsed
), kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY block_height, page ORDER BY fetch_id) AS rn
        FROM checked WHERE reason IS NULL)
    WHERE rn = 1
), kept_txs AS (
    SELECT block_height, page, fetch_id, unnest(lst) AS tx,
           unnest(range(len(lst))) AS tx_index
    FROM kept
)
"""

PAGE_REJECTS_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT fetch_id, received_at, reason FROM checked WHERE reason IS NOT NULL
"""

ACCEPTED_PAGES_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT block_height, page, fetch_id, received_at, page_total, CAST(len(lst) AS INTEGER) AS n_txs
FROM kept
"""

PAGE_FEE_STATS_SQL = f"""
WITH {CHECKED_PAGES_CTE},
sums AS (
    SELECT block_height, page, CAST(len(lst) AS BIGINT) AS n,
           CAST(list_sum(list_transform(lst, lambda x: x.fee)) AS BIGINT) AS total_fees
    FROM kept
)
SELECT block_height, page, n, total_fees, CAST(round_even(total_fees / n, 0) AS BIGINT) AS avg_fee
FROM sums
"""

_BLOCK_PAGES_CTE = """
per_block AS (SELECT block_height, max(page_total) AS page_total FROM kept GROUP BY block_height),
seen AS (
    SELECT b.block_height, b.page_total,
           CAST(count(DISTINCT k.page) FILTER (WHERE k.page BETWEEN 1 AND b.page_total) AS INTEGER)
               AS pages_seen
    FROM per_block b JOIN kept k USING (block_height)
    GROUP BY b.block_height, b.page_total
)
"""

BLOCK_COMPLETENESS_SQL = f"""
WITH {CHECKED_PAGES_CTE}, {_BLOCK_PAGES_CTE}
SELECT block_height, page_total, pages_seen, page_total - pages_seen AS missing_pages,
       page_total - pages_seen = 0 AS is_complete
FROM seen
"""

BLOCK_PAGE_GAPS_SQL = f"""
WITH {CHECKED_PAGES_CTE}, {_BLOCK_PAGES_CTE},
candidates AS (
    SELECT block_height, page_total, unnest(generate_series(1, page_total)) AS p
    FROM seen WHERE page_total - pages_seen > 0
)
SELECT block_height, page_total, list(p ORDER BY p) AS missing
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.block_height = c.block_height AND k.page = c.p)
GROUP BY block_height, page_total
"""

DELIVERED_COUNT_CHECK_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT block_height, page, CAST(len(lst) AS BIGINT) AS n_sent, CAST(len(lst) AS BIGINT) AS n_received,
       true AS matched
FROM kept
"""

PAGE_CONTENT_CONFLICTS_SQL = f"""
WITH {CHECKED_PAGES_CTE},
versions AS (
    SELECT block_height, page, fetch_id,
           array_to_string(list_transform(lst, lambda x: coalesce(x.hash, '<null>')), ',') AS version
    FROM checked WHERE reason IS NULL
)
SELECT block_height, page, count(*) AS n_fetches, count(DISTINCT version) AS n_versions,
       min(fetch_id) AS kept_fetch_id
FROM versions GROUP BY block_height, page HAVING count(DISTINCT version) >= 2
"""

REPEATED_TRANSACTIONS_ACROSS_PAGES_SQL = f"""
WITH {CHECKED_PAGES_CTE},
hashes AS (SELECT block_height, page, tx.hash AS hash FROM kept_txs WHERE tx.hash IS NOT NULL)
SELECT hash, count(*) AS n_occurrences, count(DISTINCT block_height) AS n_blocks,
       min(block_height) AS first_height,
       CAST(arg_min(page, (block_height, page)) AS INTEGER) AS first_page
FROM hashes GROUP BY hash HAVING count(*) > 1
"""

BLOCK_FEE_STATS_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT block_height, count(DISTINCT page) AS n_pages, count(*) AS n_txs,
       CAST(sum(tx.fee) AS BIGINT) AS total_fees, min(tx.fee) AS min_fee, max(tx.fee) AS max_fee,
       avg(tx.fee) AS avg_fee, CAST(sum(tx.outputs_value + tx.fee) AS BIGINT) AS total_value
FROM kept_txs GROUP BY block_height
"""

HOURLY_FEE_WINDOWS_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT CAST(time_bucket(INTERVAL 1 HOUR, make_timestamp(tx.block_time * 1000000)) AS TIMESTAMP)
           AS window_start,
       count(*) AS n_txs, CAST(sum(tx.fee) AS BIGINT) AS total_fees, avg(tx.fee) AS avg_fee
FROM kept_txs WHERE tx.block_time IS NOT NULL GROUP BY 1
"""

PAGE_ARRIVAL_DELAYS_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT block_height, page, fetch_id, list_min(list_transform(lst, lambda x: x.block_time)) AS block_time,
       received_at,
       CAST(epoch(received_at) AS BIGINT) - list_min(list_transform(lst, lambda x: x.block_time))
           AS delay_seconds
FROM kept
"""

BLOCK_FETCH_SPANS_SQL = f"""
WITH {CHECKED_PAGES_CTE}
SELECT block_height, count(*) AS n_pages, min(received_at) AS first_received,
       max(received_at) AS last_received,
       CAST(epoch(max(received_at)) - epoch(min(received_at)) AS BIGINT) AS span_seconds
FROM kept GROUP BY block_height
"""
