"""Token ids of a corpus in grammar-compressed files with random access.

Documents are encoded, closed with an end id and gathered into shards in
ascending document order. Each shard is compressed by Re-Pair: frequent pairs
of neighbouring symbols become new symbols, again and again, until a
round saves next to nothing. A pair never spans two documents, so any document can be decoded
alone from the rules and its own part of the sequence.

One shard is one row of a Parquet table, written by Spark's committer, which
lets another executor repeat a lost task. ``data`` holds, little-endian::

    int64 x 4    documents, rules, rule layers, symbols of the sequence
    int64        document ids (0 where null), then a byte each: 1 if null
    int32        symbols of each document
    int32        rules of each layer
    int32 x 2    the two symbols that each rule stands for
    int32        ids that each rule expands to
    3 bytes      each symbol of the sequence

Symbols below ``base`` are token ids, the others are rules in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import text_chunks
from ledgerflow.llm.bpe import WordIds, spans
from ledgerflow.operators.keys import checked_broadcast

# Ids after which a shard is closed, bits of the slots that count its pairs, how
# often a pair must occur to become a rule, and the share of the sequence (one
# in so many symbols) that a round must save for another to follow.
SHARD_IDS, SLOT_BITS, FREQUENT, WORTH = 1 << 20, 20, 8, 200

# Distinct words a task remembers (about 120 MB): the library is slow on new ones.
REMEMBERED = 2_000_000

SHARD_SCHEMA = "first_doc long, part int, number int, base int, n_ids long, data binary"


def compress(ids: np.ndarray, lengths: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Re-Pair over documents that stand one after another in ``ids``.

    Returns the sequence, its symbols per document, the rules, and how many
    rules each round made. A round replaces many pairs at once: of two pairs
    that overlap the more frequent one wins.
    """
    sequence = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    rules, layers = [np.zeros((0, 2), np.int64)], []
    top = base
    while len(sequence) > 1:
        # Neighbours are counted by slot; a slot may hold several pairs.
        slot = sequence[:-1] * np.uint32(0x9E3779B1)
        slot += sequence[1:] * np.uint32(0x85EBCA6B)
        slot = (slot >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
        count = np.bincount(slot, minlength=1 << SLOT_BITS).astype(np.int32)[slot]
        best = (count >= FREQUENT) & ~last[:-1]
        best[1:] &= count[1:] > count[:-1]
        best[:-1] &= count[:-1] >= count[1:]
        at = np.flatnonzero(best)
        # One pair of each slot becomes a rule; the others wait for a later round.
        slot, left, right = slot[at], sequence[at], sequence[at + 1]
        owner = np.zeros((2, 1 << SLOT_BITS), np.uint32)
        owner[0, slot], owner[1, slot] = left, right
        same = (owner[0, slot] == left) & (owner[1, slot] == right)
        at, slot = at[same], slot[same]
        used = np.flatnonzero(np.bincount(slot, minlength=1 << SLOT_BITS) >= FREQUENT)
        symbol = np.zeros(1 << SLOT_BITS, np.uint32)
        symbol[used] = top + np.arange(len(used))
        new = symbol[slot]
        at, new = at[new > 0], new[new > 0]
        if len(at) <= len(sequence) // WORTH or top + len(used) >= 1 << 24:
            break
        sequence[at] = new
        last[at] = last[at + 1]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, last = sequence[keep], last[keep]
        rules.append(owner[:, used].T.astype(np.int64))
        layers.append(len(used))
        top += len(used)
    symbols = np.zeros(len(lengths), np.int64)
    symbols[lengths > 0] = np.diff(np.flatnonzero(last), prepend=-1)
    return sequence.astype(np.int64), symbols, np.concatenate(rules), layers


class Grammar:
    """The rules of a shard, each with the ids that it expands to."""

    def __init__(self, rules: np.ndarray, layers: np.ndarray, base: int):
        self.base, first = base, 0
        self.lengths, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for size in layers:
            layer = self.expand(rules[first : first + size].ravel())
            lengths = self.length(rules[first : first + size]).sum(1)
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
            self.lengths, self.ids = np.r_[self.lengths, lengths], np.r_[self.ids, layer]
            first += size

    def length(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that each symbol expands to."""
        if not len(self.lengths):
            return np.ones(symbols.shape, np.int64)
        return np.where(symbols < self.base, 1, self.lengths[np.maximum(symbols - self.base, 0)])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Token ids of a piece of the sequence."""
        if not len(self.lengths):
            return symbols
        plain = symbols < self.base
        rule = np.maximum(symbols - self.base, 0)
        pool = np.r_[self.ids, symbols[plain]]
        starts = np.where(plain, len(self.ids) + np.cumsum(plain) - 1, self.starts[rule])
        return spans(pool, starts, self.length(symbols))


def write_shard(doc_ids: list, ids: np.ndarray, lengths: np.ndarray, base: int) -> bytes:
    sequence, symbols, rules, layers = compress(ids, lengths, base)
    grammar = Grammar(rules, np.array(layers, np.int64), base)
    return b"".join(x.tobytes() for x in (
        np.array([len(doc_ids), len(rules), len(layers), len(sequence)], "<i8"),
        np.array([x or 0 for x in doc_ids], "<i8"), np.array([x is None for x in doc_ids], np.uint8),
        symbols.astype("<i4"), np.array(layers, "<i4"), rules.astype("<i4"), grammar.lengths.astype("<i4"),
        sequence.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3],
    ))


def read_shard(data: bytes, base: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of a shard, in the order written."""
    at = 0

    def take(kind: str, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, size, at)
        at += found.nbytes
        return found

    n_docs, n_rules, n_layers, n_symbols = take("<i8", 4).tolist()
    doc_ids, unknown, symbols = take("<i8", n_docs), take("u1", n_docs), take("<i4", n_docs)
    layers, rules = take("<i4", n_layers), take("<i4", 2 * n_rules).reshape(-1, 2).astype(np.int64)
    take("<i4", n_rules)
    grammar = Grammar(rules, layers, base)
    packed = np.zeros((n_symbols, 4), np.uint8)
    packed[:, :3] = take("u1", 3 * n_symbols).reshape(-1, 3)
    sequence = packed.view("<u4").ravel().astype(np.int64)
    ids = grammar.expand(sequence).astype("<u4")
    total = np.r_[0, np.cumsum(grammar.length(sequence))]
    ends = np.cumsum(symbols)
    for doc, null, first, last in zip(doc_ids.tolist(), unknown, total[ends - symbols], total[ends]):
        yield None if null else doc, ids[first:last]


def read_pieces(data: bytes, base: int, wanted: set[int], first: int, size: int | None) -> Iterator[tuple[int, np.ndarray]]:
    """``size`` token ids from number ``first`` on, of each wanted document of a shard.

    Only the symbols that cover them are unpacked, and only the rules that these name;
    the stored lengths tell how many ids each symbol stands for.
    """
    n_docs, n_rules, n_layers, _ = np.frombuffer(data, "<i8", 4).tolist()
    at = 32
    doc_ids, at = np.frombuffer(data, "<i8", n_docs, at), at + 8 * n_docs
    known, at = np.frombuffer(data, "u1", n_docs, at) == 0, at + n_docs
    ends, at = np.cumsum(np.frombuffer(data, "<i4", n_docs, at)), at + 4 * (n_docs + n_layers)
    rules, at = np.frombuffer(data, "<i4", 2 * n_rules, at).reshape(-1, 2), at + 8 * n_rules
    lengths, at = np.frombuffer(data, "<i4", n_rules, at), at + 4 * n_rules
    for i in np.flatnonzero(known & np.isin(doc_ids, list(wanted))).tolist():
        start = int(ends[i - 1]) if i else 0
        packed = np.frombuffer(data, "u1", 3 * (int(ends[i]) - start), at + 3 * start).reshape(-1, 3)
        symbols = packed.astype(np.int64) @ [1, 1 << 8, 1 << 16]
        covered = np.ones(len(symbols), np.int64)
        covered[symbols >= base] = lengths[symbols[symbols >= base] - base]
        total = np.r_[0, np.cumsum(covered)]
        last = int(total[-1]) if size is None else min(first + size, int(total[-1]))
        low = max(int(np.searchsorted(total, first, side="right")) - 1, 0)
        high = int(np.searchsorted(total, last, side="left"))
        symbols = symbols[low:high]
        while (named := symbols >= base).any():
            # Each rule makes room for its second symbol and is replaced by both.
            places = np.cumsum(1 + named) - 1 - named
            pairs = rules[symbols[named] - base]
            symbols = np.repeat(symbols, 1 + named)
            symbols[places[named]], symbols[places[named] + 1] = pairs.T
        skipped = first - int(total[low])
        yield int(doc_ids[i]), symbols[skipped : skipped + max(last - first, 0)].astype("<u4")


@lru_cache(2)
def library_word_ids(path: str) -> tuple[WordIds, int]:
    """Words met by this Python worker with the ids the tokenizers library gives."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()}

    def encode_words(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast([x.decode() for x in spelled], add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.int32), np.array([len(x) for x in found], np.int64)

    return WordIds(encode_words, added, REMEMBERED), tokenizer.get_vocab_size()


def write_token_ids(
    documents: DataFrame, path: str, vocabulary_path: str, end_id: int = 0,
    doc_id: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS,
) -> None:
    """Write the token ids of all documents to ``path``.

    Documents stand in ascending order of ``doc_id``, null first and ties by
    text; each ends with ``end_id``, and a null text is only that. Words are
    encoded by the tokenizers library from the file ``vocabulary_path``, which
    every executor must be able to open.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base = library_word_ids(vocabulary_path)
        docs, parts, lengths, total, part = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ids, sizes = np.concatenate(parts), np.concatenate(lengths)
            row = {
                "first_doc": docs[0], "part": part, "number": len(docs), "base": base,
                "n_ids": len(ids), "data": write_shard(docs, ids, sizes, base),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for chunk in text_chunks(batch.column(1)):
                ids, offsets = known.encode(chunk)
                docs += keys[chunk.first : chunk.last]
                parts.append(np.insert(ids, offsets[1:], end_id))
                lengths.append(np.diff(offsets) + 1)
                total += len(parts[-1])
                if total >= shard_ids:
                    yield shard()
                    docs, parts, lengths, total, part = [], [], [], 0, part + 1
        if docs:
            yield shard()

    schema = pa.schema([
        ("first_doc", pa.int64()), ("part", pa.int32()), ("number", pa.int32()),
        ("base", pa.int32()), ("n_ids", pa.int64()), ("data", pa.binary()),
    ])
    rows = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc", "text")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs = list(read_shard(row["data"], row["base"]))
                sizes = np.array([len(ids) for _, ids in docs])
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc for doc, _ in docs], pa.int64()),
                    pa.array([row["first_doc"]] * len(docs), pa.int64()),
                    pa.array([row["part"]] * len(docs), pa.int32()),
                    pa.array(np.cumsum(sizes) - sizes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([ids.tobytes() for _, ids in docs], pa.binary()),
                ], ["doc_id", "first_doc", "part", "inner", "n_tokens", "ids"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One short row per shard of a million ids: a single window orders them.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        F.col("first_doc").alias("at"), F.col("part").alias("of"),
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"),
    )
    docs = shards.select("first_doc", "part", "base", "data").mapInArrow(
        unpack, "doc_id long, first_doc long, part int, inner long, n_tokens long, ids binary"
    )
    return docs.join(checked_broadcast(starts), F.col("first_doc").eqNullSafe(F.col("at")) & (F.col("part") == F.col("of"))).select(
        "doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids"
    )


def read_documents(
    spark: SparkSession, path: str, doc_ids: Sequence[int], first: int = 0, size: int | None = None
) -> DataFrame:
    """``doc_id`` and ``ids`` of a few documents, without expanding their shards.

    ``first`` and ``size`` ask for a part of each document: so many token ids, from that
    number on. Ids that no document has are left out; of documents with the same id all
    are returned.
    """
    wanted = sorted({int(x) for x in doc_ids})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = list(read_pieces(data.as_py(), base, set(wanted), first, size))
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc for doc, _ in found], pa.int64()), pa.array([ids.tobytes() for _, ids in found], pa.binary()),
                ], ["doc_id", "ids"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # The first document of each shard is a column of its own: finding the shards reads
    # nothing else, and Parquet then skips the others. A document can end one shard and
    # have a namesake at the start of the next.
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part")
    ranges = shards.select("first_doc", F.lead("first_doc").over(order).alias("until"))
    holds = F.exists(F.lit(wanted).cast("array<bigint>"), lambda x: (
        F.coalesce(F.col("first_doc") <= x, F.lit(True)) & F.coalesce(x <= F.col("until"), F.lit(True))
    ))
    starts = [row.first_doc for row in ranges.where(holds).select("first_doc").distinct().collect()]
    chosen = F.col("first_doc").isin([x for x in starts if x is not None])
    if None in starts:
        chosen = chosen | F.col("first_doc").isNull()
    return shards.where(chosen).select("base", "data").mapInArrow(unpack, "doc_id long, ids binary")
