"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two fingerprints are linked if they differ in at most
``radius`` bits. Random bit masks would miss some of those pairs; the masks here
are built so that none can be missed (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016): each bit position gets a non-zero vector of
``radius + 1`` bits, and each non-zero vector ``v`` gives a table whose mask has
the positions with an odd product with ``v``. For any ``radius`` differing
positions some ``v`` is orthogonal to all their vectors, so the pair agrees under
that mask.

Equal fingerprints are reduced to one before the search. A bucket is searched by
flood fill, which yields the links that hold it together and never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Chunk, text_chunks, words
from ledgerflow.llm.columns import free_prefix
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import ensure_checkpoint_dir

SEED = 42
# Fingerprints of a bucket that one task searches by itself (320 KB).
BUCKET = 20_000


def fingerprints(chunk: Chunk, shingle: int) -> np.ndarray:
    """SimHash of each document of the chunk, 0 for those without words."""
    starts, ends, firsts = words(chunk)
    prints = np.zeros(chunk.last - chunk.first, np.uint64)
    if not len(starts):
        return prints
    spaced = np.insert(chunk.data, chunk.offsets[1:-1], 32)
    joined = b" ".join(spaced.tobytes().lower().split())
    sizes = ends - starts + 1
    begins = np.cumsum(sizes) - sizes
    stops = begins + sizes - 1
    number = np.diff(firsts)
    windows = np.where(number > 0, np.maximum(number - shingle + 1, 1), 0)
    own = np.repeat(np.arange(len(number)), windows)
    place = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = firsts[own] + place
    last = np.minimum(first + shingle, firsts[own + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(begins[first].tolist(), stops[last].tolist())], np.uint64
    )
    # Eight bits at a time are added in the eight bytes of a word, over runs
    # short enough not to overflow a byte.
    runs = np.flatnonzero(place % 255 == 0)
    filled = np.flatnonzero(windows)
    heads = np.searchsorted(own[runs], filled)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), runs)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), heads, axis=0)
        most = (2 * counts > windows[filled, None]).astype(np.uint64)
        for byte in range(8):
            prints[filled] |= most[:, byte] << np.uint64(8 * byte + bit)
    return prints


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text column as a (signed) long.

    A-Z are lower-cased, words are runs without ASCII white space, and shingles
    are ``shingle`` words joined by spaces, hashed by XXH64. A shorter text is one
    shingle; a text without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(chunk, shingle) for chunk in text_chunks(texts)]
        return pa.array(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))

    return hashed.asNondeterministic()(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two values within ``radius`` bits agree under one."""
    vectors = (1 << radius + 1) - 1
    masks = [sum(1 << i for i in range(64) if (1 + i % vectors & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bucket_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked values: a spanning forest of the links within a bucket."""
    left, open_ = np.arange(len(prints)), []
    found: list[tuple[int, np.ndarray]] = []
    while len(left):
        if not open_:
            open_, left = [left[0]], left[1:]
        at = open_.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        if near.any():
            found.append((at, left[near]))
            open_.extend(left[near])
            left = left[~near]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([np.full(len(b), a) for a, b in found]), np.concatenate([b for _, b in found])


def _small_bucket_links(members: DataFrame, radius: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            offsets = lists.offsets.to_numpy()
            prints = lists.values.field("print").to_numpy().view(np.uint64)
            ids = lists.values.field("id").to_numpy()
            for first, last in zip(offsets[:-1], offsets[1:]):
                a, b = bucket_links(prints[first:last], radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first:last][a]), pa.array(ids[first:last][b])], ["child", "parent"])

    buckets = members.groupBy("table", "key").agg(F.collect_list(F.struct("print", "id")).alias("found"))
    return buckets.select("found").mapInArrow(search, "child long, parent long")


def _large_bucket_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links of buckets too large to search in one task, in linear size.

    Values within ``radius`` bits meet at a value that is within half the radius
    of one and the rest of it of the other, so every value is dealt to its
    surroundings. Where somebody from the smaller surroundings arrives, all who
    arrive belong together. Only bits outside the bucket's mask can differ.
    """
    def flips(mask: int) -> tuple[np.ndarray, int]:
        free = [1 << i for i in range(64) if not mask >> i & 1]
        sizes = [[sum(c) for c in combinations(free, k)] for k in range(radius - radius // 2 + 1)]
        return np.array([x for s in sizes for x in s], np.uint64), sum(map(len, sizes[: radius // 2 + 1]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = [flips(m) for m in masks]
        for batch in batches:
            for table, value, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
                change, closer = around[table]
                places = (change ^ np.uint64(value % (1 << 64))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), pa.array(np.full(len(places), own)), pa.array(np.arange(len(places)) < closer)],
                    ["place", "id", "close"],
                )

    dealt = members.select("table", "print", "id").mapInArrow(deal, "place long, id long, close boolean").distinct()
    met = dealt.groupBy("place").agg(F.min("id").alias("parent"), F.max("close").alias("close"), F.max("id").alias("last"))
    return dealt.join(met.where("close and parent < last").select("place", "parent"), "place").select(
        F.col("id").alias("child"), "parent"
    ).distinct()


def near_duplicates(
    spark: SparkSession, prints: DataFrame, radius: int = 3, bucket: int = BUCKET
) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    ``prints`` has ``doc_id`` and ``print`` (a long). Returns ``doc_id``, ``print``
    and ``component_id``, the smallest id of the group. Rows with a null id are
    kept and get the id of their group, or null if it has none.
    """
    ensure_checkpoint_dir(spark)
    prints = prints.select("doc_id", "print").checkpoint()
    masks = covering_masks(radius)
    values = prints.groupBy("print").agg(F.min("doc_id").alias("id")).where("id is not null")
    keyed = values.select("print", "id", F.posexplode(
        F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"))
    shared = keyed.groupBy("table", "key").count().where("count > 1")
    members = keyed.join(shared, ["table", "key"]).checkpoint()
    links = _small_bucket_links(members.where(F.col("count") <= bucket), radius)
    crowded = members.where(F.col("count") > bucket)
    if not crowded.isEmpty():
        links = links.unionByName(_large_bucket_links(crowded, masks, radius))
    groups = connected_components(spark, values.select(F.col("id").alias("node")), links)
    named = values.join(groups, values.id == groups.node).select("print", F.col("component").alias("component_id"))
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents with the smallest id of each group of near-duplicates.

    All columns stay. Of rows that share an id one stays; rows with a null id stay
    only if no other document is like them.
    """
    prints = documents.select("doc_id", simhash(F.col("text"), shingle).alias("print"))
    groups = near_duplicates(spark, prints, radius)
    own = free_prefix(documents.columns)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(f"{own}id")).agg(
        F.count(F.lit(1)).alias(f"{own}rows")
    ).checkpoint()
    same = F.col("doc_id") == F.col(f"{own}id")
    kept = documents.join(first.where(F.col(f"{own}rows") == 1), same, "left_semi")
    repeated = first.where(F.col(f"{own}rows") > 1)
    if not repeated.isEmpty():
        kept = kept.unionByName(documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
    unnamed = groups.where("doc_id is null and component_id is null").select(F.col("print").alias(f"{own}print")).distinct()
    if not unnamed.isEmpty():
        printed = documents.where("doc_id is null").withColumn(f"{own}print", simhash(F.col("text"), shingle))
        alone = printed.join(unnamed, f"{own}print", "left_semi").dropDuplicates([f"{own}print"])
        kept = kept.unionByName(alone.select(*documents.columns))
    return kept
