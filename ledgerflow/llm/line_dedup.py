"""Removal of repeated and nearly repeated lines by an exact similarity join.

A line is the set of its five-word shingles (a shorter line is one shingle). It
goes if an earlier line, by document id and place, has a Jaccard similarity of
``threshold`` or more. Lines without words stay.

Any order of all shingles allows prefix filtering: two similar sets share one of
their first ``size - ceil(threshold * size) + 1`` shingles. Rare ones come first
here, by a count sketch of fixed size over all lines, so common passages seldom
bring lines together. Then:

1. each task packs the shingles of its prefixes, eight bytes each, and sends them
   by hash range; what two different lines share is marked in a bit map of fixed
   size. The map only spares work: where it fills up, more lines go on to step 2;
2. lines with a marked shingle in their prefix meet by shingle, in order. Each looks
   for one earlier line that passes the length, positional and bit-signature
   filters, from the earliest on, so a group of near copies yields about one pair
   a line;
3. these pairs are verified. Lines whose pairs all fail are compared with every
   earlier line that passes the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Chunk, span_hashes, text_chunks, words
from ledgerflow.llm.columns import free_prefix
from ledgerflow.session import ensure_checkpoint_dir, new_work_dir

SHINGLE = 5
# A shingle is known by 48 bits of its hash, which leaves room to sort it together
# with its rank of rarity (4 bits) and its line (12 bits) as one number.
HASH_BITS, BLOCK = 48, 1 << 12
# Counters of the rarity sketch, and bits of the map of shared shingles. Both are
# cut into parts that tasks add up on their own.
COUNTERS, COUNTER_PARTS = 1 << 21, 64
MAP_BITS, MAP_PARTS = 27, 1024
# Packed shingles that a task holds before it sends them on.
HELD = 1 << 22

LINE_SCHEMA = "doc_id long, line int, key long, size int, words binary, prefix array<long>, places array<int>, bits array<long>"


@dataclass
class Lines:
    """The lines with words of a chunk: the document and number of each, a hash of
    its words, its place in the text, and where its words stand in the hashes of all
    words."""

    owner: np.ndarray
    number: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelled: np.ndarray
    head: np.ndarray
    count: np.ndarray

    def shingles(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the shingles of the chosen lines, with repeats, and the index of
        each one's line among those chosen."""
        head, count = self.head[chosen], self.count[chosen]
        windows = np.maximum(count - SHINGLE + 1, 1)
        line = np.repeat(np.arange(len(head)), windows)
        first = np.arange(len(line)) + np.repeat(head - np.cumsum(windows) + windows, windows)
        last = np.minimum(first + SHINGLE, np.repeat(head + count, windows))
        return span_hashes(self.spelled, first, last) >> np.uint64(64 - HASH_BITS), line


def chunk_lines(chunk: Chunk) -> Lines:
    starts, ends, firsts = words(chunk)
    spelled = span_hashes(chunk.data, starts, ends)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    newlines = np.flatnonzero(chunk.data == 10)
    number = np.searchsorted(newlines, starts) - np.searchsorted(newlines, chunk.offsets[:-1])[owner]
    new = np.ones(len(starts), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.r_[head, len(starts)])
    key = span_hashes(spelled, head, head + count)
    return Lines(owner[head], number[head], key, starts[head], ends[head + count - 1], spelled, head, count)


def prefix_sizes(sizes: np.ndarray, threshold: float) -> np.ndarray:
    return sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; on whole numbers, sorting beats ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def rarest_first(hashes: np.ndarray, line: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each line, rare ones first and ties by hash: hashes,
    place of each in its line, and the size of each line."""
    packed = hashes | ranks[hashes & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(HASH_BITS)
    packed |= (line % BLOCK).astype(np.uint64) << np.uint64(HASH_BITS + 4)
    n_lines, found, sizes = int(line[-1]) + 1, [], []
    borders = np.searchsorted(line, np.arange(0, n_lines + BLOCK, BLOCK))
    for lo, hi in zip(borders[:-1], borders[1:]):
        block = distinct(packed[lo:hi])
        found.append(block)
        sizes.append(np.bincount((block >> np.uint64(HASH_BITS + 4)).astype(np.int64)))
    packed, size = np.concatenate(found), np.concatenate(sizes)
    place = np.arange(len(packed)) - np.repeat(np.cumsum(size) - size, size)
    return packed & np.uint64((1 << HASH_BITS) - 1), place, size


def shingle_ranks(documents: DataFrame) -> np.ndarray:
    """Rank of rarity, from 0 to 15, of each counter of a sketch that counts the
    shingles of all lines, up to 255 in a task: how far it lies above what chance
    explains."""
    width = COUNTERS // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                hashes = chunk_lines(chunk).shingles()[0]
                np.add.at(total, (hashes & np.uint64(COUNTERS - 1)).astype(np.int64), np.uint32(1))
        for part in np.flatnonzero(total.reshape(COUNTER_PARTS, width).any(1)):
            counts = np.minimum(total[part * width : (part + 1) * width], 255).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                total = totals.setdefault(part, np.zeros(width, np.int64))
                total += np.frombuffer(counts.as_buffer(), np.uint8)
        for part, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()])], ["part", "counts"])

    schema = "part int, counts binary"
    totals = np.zeros((COUNTER_PARTS, width), np.int64)
    for row in documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        totals[row.part] = np.frombuffer(row.counts, np.int64)
    usual = max(float(np.median(totals)), 1.0)
    above = np.maximum(totals.ravel() - usual, 0) / np.sqrt(usual)
    return np.minimum(3 * np.log2(1 + above), 15).astype(np.uint8)


def outermost(packed: np.ndarray) -> np.ndarray:
    """Of packed shingles, the least and the greatest with the same upper half."""
    packed = distinct(packed)
    half = packed >> np.uint64(32)
    change = half[1:] != half[:-1]
    return packed[np.r_[True, change] | np.r_[change, True]] if len(packed) else packed


def planes(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as all first bytes, all second ones and so on: the upper
    bytes hardly change, so Spark's compression shrinks them."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def shared_map(documents: DataFrame, ranks, threshold: float) -> np.ndarray:
    """Bit map of the shingles found in the prefixes of different lines.

    A shingle is packed as 32 bits of its hash and 32 bits of its line's."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sent() -> pa.RecordBatch:
            found = outermost(np.concatenate(held))
            borders = np.searchsorted(found >> np.uint64(54), np.arange(MAP_PARTS + 1))
            parts = np.flatnonzero(np.diff(borders))
            blobs = [planes(found[borders[i] : borders[i + 1]]) for i in parts]
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(blobs, pa.binary())], ["part", "packed"])

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                lines = chunk_lines(chunk)
                if not len(lines.key):
                    continue
                hashes, place, size = rarest_first(*lines.shingles(), ranks.value)
                inside = place < np.repeat(prefix_sizes(size, threshold), size)
                line = np.repeat(lines.key & np.uint64(0xFFFFFFFF), size)[inside]
                held.append(hashes[inside] >> np.uint64(HASH_BITS - 32) << np.uint64(32) | line)
                if sum(map(len, held)) > HELD:
                    yield sent()
                    held.clear()
        if held:
            yield sent()

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, np.zeros(0, np.uint64)

        def bits() -> pa.RecordBatch:
            half = held >> np.uint64(32)
            shared = half[1:][half[1:] == half[:-1]] >> np.uint64(32 - MAP_BITS)
            own = np.zeros((1 << MAP_BITS) // MAP_PARTS, np.uint8)
            own[(shared % np.uint64(len(own))).astype(np.int64)] = 1
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(own).tobytes()])], ["part", "packed"])

        for batch in batches:
            numbers = batch["part"].to_numpy()
            for number in np.unique(numbers):
                if part is not None and number != part:
                    yield bits()
                    held = held[:0]
                part = int(number)
                new = [from_planes(x) for x in batch["packed"].filter(pa.array(numbers == number))]
                held = outermost(np.concatenate([held, *new]))
        if part is not None:
            yield bits()

    schema = "part int, packed binary"
    sent = documents.select("text").mapInArrow(packed, schema).repartition("part").sortWithinPartitions("part")
    found = np.zeros((MAP_PARTS, (1 << MAP_BITS) // MAP_PARTS // 8), np.uint8)
    for row in sent.mapInArrow(marked, schema).collect():
        found[row.part] = np.frombuffer(row.packed, np.uint8)
    return found.ravel()


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


def list_lines(documents: DataFrame, ranks, bits, threshold: float) -> DataFrame:
    """Every line with words: its place and the hash of its words. Those with a
    shared shingle in their prefix also have their words and what the search needs."""
    names = [x.split()[0] for x in LINE_SCHEMA.split(", ")]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def is_marked(hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(HASH_BITS - MAP_BITS)).astype(np.int64)
        return (bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(1)):
                lines = chunk_lines(chunk)
                if not len(lines.key):
                    continue
                places = [
                    ids[chunk.first : chunk.last][lines.owner].astype(np.int64),
                    lines.number.astype(np.int32), lines.key.view(np.int64),
                ]
                hashes, line = lines.shingles()
                kept = np.flatnonzero(np.bincount(line[is_marked(hashes)]))
                if len(kept):
                    hashes, place, size = rarest_first(*lines.shingles(kept), ranks.value)
                    shared = is_marked(hashes) & (place < np.repeat(prefix_sizes(size, threshold), size))
                    n_shared = np.add.reduceat(shared.astype(np.int64), np.cumsum(size) - size)
                    some = n_shared > 0
                    of_some = np.repeat(some, size)
                    kept, n_shared, size = kept[some], n_shared[some], size[some]
                if len(kept):
                    # Signature: the parity, in 256 bits, of the shingles that fall on each bit.
                    slot = np.repeat(np.arange(len(kept)) * 256, size) + (hashes[of_some] % np.uint64(256)).astype(np.int64)
                    parity = np.bincount(slot, minlength=256 * len(kept)).reshape(-1, 256) % 2
                    signature = np.packbits(parity.astype(np.uint8), axis=1).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        *(pa.array(x[kept]) for x in places), pa.array(size, pa.int32()),
                        pa.array([chunk.data[a:b].tobytes() for a, b in zip(lines.start[kept], lines.end[kept])], pa.binary()),
                        _lists(hashes[shared].view(np.int64), n_shared),
                        _lists(place[shared].astype(np.int32), n_shared), _lists(signature.ravel(), np.full(len(kept), 4)),
                    ], names)
                rest = np.ones(len(lines.key), bool)
                rest[kept] = False
                n = int(rest.sum())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x[rest]) for x in places), pa.nulls(n, pa.int32()), *(pa.nulls(n, kind) for kind in kinds)], names
                )

    return documents.select("doc_id", "text").mapInArrow(listed, LINE_SCHEMA)


def candidates(run: dict[str, np.ndarray], threshold: float, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same shingle that pass the filters: the later and the
    earlier one. Rows are ordered by shingle and then by place in the corpus."""
    shingle, size, place, bits = run["shingle"], run["size"].astype(np.int64), run["place"], run["bits"]
    rows = np.arange(len(shingle))
    head = np.maximum.accumulate(np.where(np.r_[True, shingle[1:] != shingle[:-1]], rows, 0))
    active, step = rows[run["open"]], 0
    found: list[tuple[np.ndarray, np.ndarray]] = [(rows[:0], rows[:0])]
    while len(active):
        active = active[head[active] + step < active]
        other = head[active] + step
        a, b = size[active], size[other]
        need = np.ceil(threshold / (1 + threshold) * (a + b) - 1e-9)
        passed = np.minimum(a, b) >= threshold * np.maximum(a, b) - 1e-9
        p, q = place[active], place[other]
        passed &= np.minimum(p, q) + np.minimum(a - p, b - q) >= need
        passed &= (a + b - np.bitwise_count(bits[active] ^ bits[other]).sum(1, dtype=np.int64)) // 2 >= need
        passed &= run["key"][active] != run["key"][other]
        found.append((active[passed], other[passed]))
        if not every:
            active = active[~passed]
        step += 1
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def find_pairs(postings: DataFrame, threshold: float, every: bool) -> DataFrame:
    """Pairs of different sets that meet at a shingle and pass the filters."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def found(table: pa.Table) -> pa.RecordBatch:
            run = {name: table[name].to_numpy() for name in ("shingle", "key", "size", "place", "open")}
            run["bits"] = np.stack([table[f"bits{i}"].to_numpy() for i in range(4)], 1).view(np.uint64)
            later, earlier = candidates(run, threshold, every)
            pairs = np.unique(np.stack([run["key"][later], run["key"][earlier]], 1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["key", "earlier"])

        for batch in batches:
            # The last shingle may go on in the next batch.
            shingle = batch["shingle"].to_numpy()
            cut = int(np.searchsorted(shingle, shingle[-1])) if len(shingle) else 0
            if len(shingle) and (cut or (waiting and waiting[-1]["shingle"][-1].as_py() != shingle[0])):
                yield found(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", "doc_id", "line")
    return ordered.mapInArrow(search, "key long, earlier long").distinct()


def mark(hashes: DataFrame) -> Broadcast:
    """A bit map of fixed size of a column of 64-bit hashes, for the tasks."""
    top = F.shiftrightunsigned(hashes.columns[0], 64 - MAP_BITS)
    found = (
        hashes.select(F.shiftright(top, 5).alias("slot"), top.bitwiseAND(F.lit(31)).cast("int").alias("bit"))
        .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    )
    bits = np.zeros(1 << MAP_BITS - 5, np.uint32)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def are_marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = (hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (bits[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)


def lines_of(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The lines with one of the keys, once each, and few others: the bit map keeps
    those out of the shuffle."""
    marks = mark(keys)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, firsts = np.unique(batch["key"].to_numpy(), return_index=True)
            yield batch.take(pa.array(firsts[are_marked(keys, marks.value)]))

    return lines.mapInArrow(chosen, lines.schema).dropDuplicates(["key"])


def lines_meeting(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """All lines that share a shingle of their prefix with a line of the keys, and
    few others."""
    shingles = lines_of(lines.select("key", "prefix"), keys).select(F.explode("prefix").alias("shingle"))
    marks = mark(shingles.select(F.shiftleft("shingle", 64 - HASH_BITS).alias("shingle")))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = pc.list_value_length(batch["prefix"]).to_numpy()
                shingles = pc.list_flatten(batch["prefix"]).to_numpy() << (64 - HASH_BITS)
                met = np.logical_or.reduceat(are_marked(shingles, marks.value), np.cumsum(sizes) - sizes)
                yield batch.filter(pa.array(met))

    return lines.mapInArrow(chosen, lines.schema)


def are_similar(first: pa.Array, second: pa.Array, threshold: float) -> np.ndarray:
    """Whether the lines at the same place of two columns reach the threshold."""
    n, hashes, rows = len(first), [], []
    both = pa.concat_arrays([x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (first, second)])
    for chunk in text_chunks(both.cast(pa.large_binary()).cast(pa.large_string())):
        lines = chunk_lines(chunk)
        found, line = lines.shingles()
        hashes.append(found)
        rows.append(lines.owner[line] + chunk.first)
    if not n:
        return np.zeros(0, bool)
    shingle, row = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((row, shingle, row % n))
    shingle, row = shingle[order], row[order]
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])]
    shingle, row = shingle[new], row[new]
    total = np.bincount(row % n, minlength=n)
    # A shingle of both lines stands twice in a row.
    common = np.bincount(row[1:][(shingle[1:] == shingle[:-1]) & (row[1:] == row[:-1] + n)] % n, minlength=n)
    return common >= threshold * (total - common) - 1e-9


def similar_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Keys of the lines that have an earlier similar line with other words."""
    narrow, words = lines.drop("words"), lines.select("key", "words")

    def postings(lines: DataFrame) -> DataFrame:
        about = F.struct("doc_id", "line", "size", "bits", "prefix", "places")
        return lines.groupBy("key").agg(F.min_by(about, F.struct("doc_id", "line")).alias("x")).select(
            "key", "x.doc_id", "x.line", "x.size", *[F.col("x.bits")[i].alias(f"bits{i}") for i in range(4)],
            F.explode(F.arrays_zip("x.prefix", "x.places")).alias("at"),
        ).select("*", F.col("at.prefix").alias("shingle"), F.col("at.places").alias("place")).drop("at")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = are_similar(batch["a"], batch["b"], threshold)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(similar)], ["key", "similar"])

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        known = lines_of(words, pairs.select("key").union(pairs.select("earlier")))
        a = known.select("key", F.col("words").alias("a"))
        b = known.select(F.col("key").alias("earlier"), F.col("words").alias("b"))
        texts = pairs.join(a, "key").join(b, "earlier").select("key", "a", "b")
        return texts.mapInArrow(compared, "key long, similar boolean").groupBy("key").agg(F.max("similar").alias("similar"))

    first = verified(find_pairs(postings(narrow).withColumn("open", F.lit(True)), threshold, every=False)).checkpoint()
    found, failed = first.where("similar").select("key"), first.where("not similar").select("key", F.lit(True).alias("open"))
    if failed.isEmpty():
        return found
    again = postings(lines_meeting(narrow, failed.select("key"))).join(failed, "key", "left").withColumn("open", F.coalesce("open", F.lit(False)))
    return found.unionByName(verified(find_pairs(again, threshold, every=True)).where("similar").select("key"))


def repeated_lines(spark: SparkSession, documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that has an earlier match.

    Rows that share an id count as one document. Documents with a null id neither
    lose lines nor cost others theirs.
    """
    ensure_checkpoint_dir(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ranks = spark.sparkContext.broadcast(shingle_ranks(documents))
    bits = spark.sparkContext.broadcast(shared_map(documents, ranks, threshold))
    path = new_work_dir(spark, "lines")
    list_lines(documents, ranks, bits, threshold).write.parquet(path, compression="zstd")
    lines = spark.read.parquet(path)
    similar = similar_lines(lines.where("size is not null"), threshold)
    places = lines.select("doc_id", "line", "key")
    copies = places.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    known = copies.where("n > 1").select("key", "first").join(similar.withColumn("similar", F.lit(True)), "key", "full")
    return (
        places.join(known, "key")
        .where(F.col("similar") | (F.struct("doc_id", "line") > F.col("first")))
        .select("doc_id", "line")
    )


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without the lines that match an earlier one.

    All rows and columns stay; a document that loses every line has an empty text,
    a null text stays null, and ``n_chars``, if there, follows the text.
    """
    own = free_prefix(documents.columns)
    removed = repeated_lines(spark, documents, threshold).groupBy(F.col("doc_id").alias(f"{own}id")).agg(
        F.collect_set("line").alias(f"{own}lines")
    )
    joined = documents.join(removed, F.col("doc_id") == F.col(f"{own}id"), "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(f"{own}lines", i))
    text = F.when(F.col(f"{own}lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*documents.columns)
