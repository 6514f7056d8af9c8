"""Drawing the documents that are most like a target corpus.

Each document gets the mean log-ratio of how common its word runs are in the
target and in the documents themselves, plus Gumbel noise, so that taking the
highest scores is a draw without replacement in proportion to that likeness.

The cutoff is found without sorting all scores: quantile sketches give a bracket
that should hold it, exact counts outside the bracket prove that it does or widen
it, and only what lies inside is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Chunk, sums, text_chunks
from ledgerflow.llm.columns import free_prefix
from ledgerflow.operators.keys import checked_broadcast
from ledgerflow.session import ensure_checkpoint_dir

# Bytes that belong to words: digits, letters and all beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words above this many bytes are check-summed one by one.
LONG = 48
# Half the width of a bracket in shares of all rows, the error of the sketches that
# it is read from, and the rows up to which a bracket is sorted.
HALF_WIDTH, SKETCH_ERROR, SORTED_ROWS = 0.002, 0.001, 200_000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def crc32_on(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Carry on each CRC-32 over the bytes ``data[start:end]``."""
    state, size = ~crc, ends - starts
    order = np.argsort(-np.where(size > LONG, 0, size), kind="stable")
    left = np.searchsorted(-np.where(size > LONG, 0, size)[order], -np.arange(LONG), side="left")
    for step in range(LONG):
        own = order[: left[step]]
        if not len(own):
            break
        state[own] = CRC[(state[own] ^ data[starts[own] + step]) & 255] ^ (state[own] >> 8)
    state = ~state
    for i in np.flatnonzero(size > LONG):
        state[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(crc[i]))
    return state


def features(chunk: Chunk, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each run of 1 to ``longest`` words, the document it lies in, and the
    words of each document."""
    data = LOWER[chunk.data]
    inside = np.r_[False, IN_WORD[data], False]
    begins, finishes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = chunk.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = finishes[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    n_words = np.diff(np.searchsorted(starts, chunk.offsets))
    owner = np.repeat(np.arange(len(n_words)), n_words)
    found, owners = [], []
    first, state = np.arange(len(starts)), np.zeros(len(starts), np.uint32)
    space = np.array([32], np.uint8)
    for more in range(longest):
        if more:
            keep = first + more < len(starts)
            keep[keep] = owner[first[keep] + more] == owner[first[keep]]
            first, state = first[keep], state[keep]
            state = crc32_on(state, space, np.zeros(len(first), np.int64), np.ones(len(first), np.int64))
        state = crc32_on(state, data, starts[first + more], ends[first + more])
        found.append(state % np.uint32(buckets))
        owners.append(owner[first])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                total += np.bincount(features(chunk, buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between target and source of each bucket, with
    one added to every count."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
        for s, t in zip(source.tolist(), target.tolist())
    ], np.int64)


def weight(text: Column, gains: np.ndarray, longest: int) -> Column:
    """``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (0 if
    there are no features), of each text."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weighed(texts: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64),) * 3]
        for chunk in text_chunks(texts):
            bucket, owner, n_words = features(chunk, len(gains), longest)
            order = np.argsort(owner, kind="stable")
            number = np.bincount(owner, minlength=len(n_words))
            total = sums(gains[bucket[order]], np.r_[0, np.cumsum(number)])
            parts.append((n_words, number, total // np.maximum(number, 1)))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], ["n_words", "n_features", "weight"]
        )

    return weighed(text)


def kth_value(rows: DataFrame, column: str, k: int) -> int:
    """The ``k``-th smallest value (from 1) of a column without nulls."""
    below, n, width = 0, rows.count(), HALF_WIDTH
    while True:
        at = (k - below - 0.5) / n
        shares = [max(at - width, 0.0), min(at + width, 1.0)]
        low, high = rows.approxQuantile(column, shares, min(width / 2, SKETCH_ERROR))
        low, high = int(low), int(high)
        value = F.col(column)
        under, within = rows.agg(F.count_if(value < low), F.count_if(value.between(low, high))).first()
        if not below + under < k <= below + under + within:
            width = min(4 * width, 1.0)
            continue
        if low == high:
            return low
        inside = rows.where(value.between(low, high)).select(column)
        if within <= SORTED_ROWS:
            return inside.orderBy(column).offset(k - below - under - 1).first()[0]
        if within == n:
            # The sketch can't part these rows; halve the range of values instead.
            middle = (low + high) // 2
            upper = rows.agg(F.count_if(value <= middle)).first()[0]
            take_low = k - below <= upper
            rows = inside.where(value <= middle if take_low else value > middle)
            below, n = (below, upper) if take_low else (below + upper, n - upper)
            continue
        rows, below, n, width = inside, below + under, within, HALF_WIDTH


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number the rows 1, 2, 3 ... in ``order``: Spark sorts them over many tasks, and
    each task starts after the rows of the tasks before it."""
    prefix = free_prefix([*rows.columns, name])
    place, part, start = prefix + "place", prefix + "part", prefix + "start"
    # The high bits of this id are the partition, the low 33 bits count its rows.
    placed = rows.orderBy(*order).checkpoint().withColumn(place, F.monotonically_increasing_id())
    placed = placed.withColumn(part, F.shiftright(place, 33))
    sizes = sorted(placed.groupBy(part).count().collect())
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    before = rows.sparkSession.createDataFrame(starts, f"{part} long, {start} long")
    rank = F.col(start) + F.col(place).bitwiseAND((1 << 33) - 1) + 1
    return placed.join(checked_broadcast(before), part).withColumn(name, rank).drop(place, part, start)


def resample(
    spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
    buckets: int = 10_000, longest: int = 1, seed: int = 2024, text: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts the drawn documents from the highest score, equal scores by
    ``doc_id``; it is null for the others. ``percent`` of the documents with at least
    ``min_words`` words are drawn, rounded down. Null texts have no words; a null id
    comes before all others. Rows with equal id and score count one by one.
    """
    ensure_checkpoint_dir(spark)
    gains = bucket_gains(*(bucket_counts(x, text, buckets, longest) for x in (documents, target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    weighed = documents.select("doc_id", weight(F.col(text), gains, longest).alias("w"))
    scored = weighed.select(
        "doc_id", "w.n_words", "w.n_features", "w.weight",
        (F.col("w.weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
    ).checkpoint()
    fits = F.col("n_words") >= min_words
    result = ["doc_id", "n_features", "weight", "score"]
    number = scored.where(fits).count() * percent // 100
    if not number:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    lowest = F.lit(-(1 << 63))
    entered = scored.select("*", (-F.col("score")).alias("loss"), F.coalesce("doc_id", lowest).alias("id"))
    able = entered.where(fits)
    loss = kth_value(able, "loss", number)
    better = able.where(F.col("loss") < loss).count()
    last = kth_value(able.where(F.col("loss") == loss), "id", number - better)
    drawn = fits & ((F.col("loss") < loss) | ((F.col("loss") == loss) & (F.col("id") <= last)))
    order = ranked(entered.where(drawn), [F.col("loss"), F.col("id")], "rank")
    # Rows with the same id and score as the last one may exceed the number.
    return order.select(*result, F.when(F.col("rank") <= number, F.col("rank")).alias("rank")).unionByName(
        entered.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank"))
    )
