"""Log-probabilities of texts under a word-pair language model.

Spark counts which word follows which over all training texts. The counts are kept
as sorted hash arrays in files of the shared folder, cut by hash into shards, and
workers map these files into memory, so a model may be far larger than a worker.
Interpolated Kneser-Ney smoothing with three discounts turns counts into
probabilities when a text is scored.

The files grow with the corpus: one entry per distinct word pair, one per word.
Longer n-grams are left out on purpose; nearly every word would then bring an entry
of its own, and the model would outgrow the texts.

Workers must reach ``spark.checkpoint.dir`` themselves. Files that can't be mapped,
as in an object store, are read whole, one shard at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Chunk, distinct, span_hashes, text_chunks, words
from ledgerflow.session import new_work_dir

# Hashes of the mark before a text's first word and of the one after its last word.
BEGIN, END = np.int64(-7_046_029_254_386_353_131), np.int64(8_476_663_413_540_573_697)
# Pairs a task holds before it sums them up, and bytes of text scored at once.
COUNTED, SCORED = 1 << 21, 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Values stored for each key: of a pair, how often it occurs; of a word, how often it
# occurs, after how many different words, how often it is followed, and by how many
# words that follow it once, twice or more often.
WORD_VALUES = ["n", "before", "followed", "once", "twice", "more"]
VALUES = {"pairs": ["n"], "words": WORD_VALUES}
# Counts of pairs are exact up to 2**24 and to seven digits beyond.
VALUE_TYPE = {"pairs": np.float32, "words": np.float64}


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64`` of two longs."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = np.full(len(first), 42, np.uint64)
    for part in (first, second):
        h += p5 + np.uint64(8)
        h ^= turn(part.view(np.uint64) * p2, 31) * p1
        h = turn(h, 27) * p1 + p4
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        h ^= h >> np.uint64(32)
    return h.view(np.int64)


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and end mark, of what stands before it, and the place of each
    document's first token, with the total at the end."""
    starts, ends, firsts = words(chunk)
    own = span_hashes(LOWER[chunk.data], starts, ends).view(np.int64)
    token = np.insert(own, firsts[1:], END)
    offsets = firsts + np.arange(len(firsts))
    before = np.r_[BEGIN, token[:-1]]
    before[offsets[:-1]] = BEGIN
    return token, before, offsets


Reader = Callable[[Chunk], tuple[np.ndarray, np.ndarray, np.ndarray]]


def packed(before: np.ndarray, token: np.ndarray, n: np.ndarray) -> bytes:
    """Counted pairs as compressed bytes: each distinct word once, then the pairs as places
    in the table of all pairs of these words. Both are sorted and stored as gaps."""
    names, at = np.unique(np.r_[before, token], return_inverse=True)
    place = at[: len(n)] * len(names) + at[len(n) :]
    order = np.argsort(place)
    columns = np.diff(names, prepend=0), np.diff(place[order], prepend=0), n[order]
    # All lowest bytes first, then all second ones: the higher ones are nearly all alike.
    data = b"".join(x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in columns)
    return np.array([len(names), len(n)], np.int64).tobytes() + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_names, size = np.frombuffer(data, np.int64, 2).tolist()
    whole = np.frombuffer(pa.decompress(data[16:], 8 * (n_names + 2 * size), "zstd", asbytes=True), np.uint8)
    names, place, n = (
        np.ascontiguousarray(x.reshape(8, -1).T).view(np.int64)[:, 0]
        for x in np.split(whole, [8 * n_names, 8 * (n_names + size)])
    )
    names = np.cumsum(names)
    first, second = np.divmod(np.cumsum(place), n_names)
    return names[first], names[second], n


def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted keys, first and second words and counts of all pairs of the parts."""
    before, token, n = (np.concatenate(x) for x in zip(*parts))
    key = pair_hash(before, token)
    order = np.argsort(key)
    key = key[order]
    first = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1]
    at = order[first]
    return key[first], before[at], token[at], np.add.reduceat(n[order], first)


def count_pairs(texts: DataFrame, text: str, bits: int, read: Reader = tokens) -> DataFrame:
    """``shard``, ``pairs``: word pairs counted in parts and packed by shard.

    A task passes its counts on once it holds many different pairs, so pairs that keep
    coming back are sent once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def by_shard(key: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
            borders = shard_borders(key, bits)
            parts = [packed(*(x[i:j] for x in columns)) for i, j in zip(borders[:-1], borders[1:])]
            shards = (key[borders[:-1]] >> np.int64(64 - bits)).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(shards), pa.array(parts, pa.binary())], ["shard", "pairs"])

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                token, before, _ = read(chunk)
                held.append((before, token, np.ones(len(token), np.int64)))
                if sum(len(x[0]) for x in held) >= COUNTED:
                    key, *columns = summed(held)
                    held = [tuple(columns)]
                    if len(key) >= COUNTED // 2:
                        yield by_shard(key, *columns)
                        held = []
        if held:
            yield by_shard(*summed(held))

    return texts.select(text).mapInArrow(count, "shard int, pairs binary")


def shard_borders(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard begins in sorted keys, with their number at the end."""
    return np.r_[0, np.flatnonzero(np.diff(keys >> np.int64(64 - bits))) + 1, len(keys)] if len(keys) else np.zeros(1, int)


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, first and second words and counts of each shard, its parts summed up."""
    held, shard, limit = [], None, COUNTED
    for batch in batches:
        for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            if held and number != shard:
                yield summed(held)
                held, limit = [], COUNTED
            shard = number
            held.append(unpacked(part.as_py()))
            # Summed up on the way, so that memory follows the different pairs of a shard.
            if sum(len(x[0]) for x in held) >= limit:
                held = [summed(held)[1:]]
                limit = max(COUNTED, 2 * len(held[0][0]))
    if held:
        yield summed(held)


def word_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs of each shard tell about each of their words."""
    for _, before, token, n in whole_shards(batches):
        names, at = np.unique(np.r_[before, token], return_inverse=True)
        first, second = at[: len(n)], at[len(n) :]
        sums = (
            np.bincount(second, n, len(names)), np.bincount(second, minlength=len(names)), np.bincount(first, n, len(names)),
            *(np.bincount(first, x, len(names)) for x in (n == 1, n == 2, n > 2)),
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), *[pa.array(x.astype(np.int64)) for x in sums]], ["key", *WORD_VALUES]
        )


def write_shard(folder: str, table: str, bits: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Write one shard, all keys and then each of the values, and return its entry.

    A repeated task writes new files; only those of the task that counts are listed.
    """
    name = f"{folder}/{table}-{uuid.uuid4().hex}"
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(path.rsplit("/", 1)[0])
    with system.open_output_stream(path) as out:
        out.write(columns[0].tobytes())
        for column in columns[1:]:
            out.write(column.astype(VALUE_TYPE[table]).tobytes())
    smoothed = columns[1 if table == "pairs" else 2]
    return pa.RecordBatch.from_pylist([{
        "place": table, "shard": int(columns[0][0] >> np.int64(64 - bits)), "file": name, "rows": len(columns[0]),
        "n": int(columns[1].sum()), "times": [int((smoothed == k).sum()) for k in range(5)], "total": int(smoothed.sum()),
    }], schema=LISTED_ARROW)


def store_words(sorted_rows: DataFrame, folder: str, bits: int) -> DataFrame:
    """Store words that are sorted by ``key`` in partitions of whole shards."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [batch.column(name).to_numpy() for name in ["key", *WORD_VALUES]]
            borders = shard_borders(columns[0], bits)
            for start, end in zip(borders[:-1], borders[1:]):
                if held and held[0][0][0] >> np.int64(64 - bits) != columns[0][start] >> np.int64(64 - bits):
                    yield write_shard(folder, "words", bits, [np.concatenate(x) for x in zip(*held)])
                    held = []
                held.append([x[start:end] for x in columns])
        if held:
            yield write_shard(folder, "words", bits, [np.concatenate(x) for x in zip(*held)])

    return sorted_rows.mapInArrow(write, LISTED)


def store_pairs(parts: DataFrame, folder: str, bits: int) -> DataFrame:
    """Store packed pairs that are sorted by ``shard`` in partitions of whole shards."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, _, n in whole_shards(batches):
            yield write_shard(folder, "pairs", bits, [key, n])

    return parts.mapInArrow(write, LISTED)


LISTED = "place string, shard int, file string, rows long, n long, times array<long>, total long"
LISTED_ARROW = pa.schema([
    ("place", pa.string()), ("shard", pa.int32()), ("file", pa.string()), ("rows", pa.int64()),
    ("n", pa.int64()), ("times", pa.list_(pa.int64())), ("total", pa.int64()),
])


@lru_cache(maxsize=1 << 14)
def mapped(path: str) -> np.ndarray:
    return np.memmap(path, np.uint8, "r")


def opened(name: str, table: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a stored shard, mapped where the file system allows it."""
    system, path = fs.FileSystem.from_uri(name)
    if isinstance(system, fs.LocalFileSystem):
        data = mapped(path)
    else:
        with system.open_input_file(path) as file:
            data = np.frombuffer(file.read(), np.uint8)
    kind, columns = np.dtype(VALUE_TYPE[table]), len(VALUES[table])
    rows = len(data) // (8 + columns * kind.itemsize)
    return data[: 8 * rows].view(np.int64), data[8 * rows :].view(kind).reshape(columns, rows)


@dataclass
class Level:
    """A stored table and the sums that its discounts are made of."""

    table: str
    files: dict[int, str]
    bits: int
    total: int
    discounts: np.ndarray
    saved: float

    @staticmethod
    def of(table: str, listed: list, bits: int) -> Level:
        lines = [x for x in listed if x.place == table]
        times = np.sum([x.times for x in lines], axis=0) if lines else np.zeros(5)
        more = sum(x.rows for x in lines) - times[:3].sum()
        return Level(
            table, {x.shard: x.file for x in lines}, bits, sum(x.total for x in lines), discounts(*times[1:]),
            float(discounts(*times[1:]) @ [0, times[1], times[2], more]),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The stored values of each key, a row per value; zeros where it is missing."""
        unique, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(VALUES[self.table]), len(unique)), np.int64)
        borders = shard_borders(unique, self.bits)
        for start, end in zip(borders[:-1], borders[1:]):
            name = self.files.get(int(unique[start] >> np.int64(64 - self.bits)))
            if name is None:
                continue
            stored, values = opened(name, self.table)
            at = np.minimum(np.searchsorted(stored, unique[start:end]), len(stored) - 1)
            found[:, start:end] = np.where(stored[at] == unique[start:end], values[:, at], 0)
        return found[:, back]


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many entries occur
    once to four times; even steps where a corpus is too small to tell."""
    if not min(ones, twos, threes, fours):
        return np.array([0, 0.5, 1, 1.5])
    y = ones / (ones + 2 * twos)
    found = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    return np.clip(found, 0, [0, 1, 2, 3])


@dataclass
class PairModel:
    """A trained model: where its files lie, and the sums over all of them."""

    pairs: Level
    words: Level
    tokens: int
    vocabulary: int

    def logs(self, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Base-10 log-probability of each token after the one before it, and how often
        the token occurs in the training texts."""
        key = pair_hash(before, token)
        at, back = distinct(key)
        key, token, before = key[at], token[at], before[at]
        n, predecessors = self.words.find(token)[:2]
        _, _, followed, once, twice, more = self.words.find(before)
        single = 1 / (self.vocabulary + 1)
        if self.words.total:
            kept = predecessors - self.words.discounts[np.minimum(predecessors, 3)]
            single = (kept + self.words.saved * single) / self.words.total
        times = self.pairs.find(key)[0]
        off = self.pairs.discounts
        kept = times - off[np.minimum(times, 3)] + (off[1] * once + off[2] * twice + off[3] * more) * single
        return np.log10(np.where(followed > 0, kept / np.maximum(followed, 1), single))[back], n[back]


def train(spark: SparkSession, texts: DataFrame, text: str = "text", read: Reader = tokens) -> PairModel:
    """Count the word pairs of all texts and store them under ``spark.checkpoint.dir``.

    Null texts are empty ones: their only token is the end mark. ``read`` may put
    several words in one place.
    """
    folder = new_work_dir(spark, "word-pairs")
    bits = max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    parts = count_pairs(texts, text, bits, read).repartition("shard").sortWithinPartitions("shard")
    sides = parts.mapInArrow(word_sides, "key long, " + ", ".join(f"{x} long" for x in WORD_VALUES))
    single = sides.groupBy("key").agg(*[F.sum(x).alias(x) for x in WORD_VALUES])
    single = single.repartition(F.shiftright("key", 64 - bits)).sortWithinPartitions("key")
    # One job for both, so that the texts are read and their pairs shuffled only once.
    listed = store_pairs(parts, folder, bits).unionByName(store_words(single, folder, bits)).collect()
    words_of = [x for x in listed if x.place == "words"]
    # What only stands before others, the mark of a text's beginning, isn't a word.
    vocabulary = sum(x.rows - x.times[0] for x in words_of)
    return PairModel(
        Level.of("pairs", listed, bits), Level.of("words", listed, bits), sum(x.n for x in words_of), vocabulary
    )


def score(text: Column, model: PairModel) -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text.

    Tokens are the words, with A-Z lower-cased, and one end mark; ``n_known`` of them
    occur in the training texts. ``score`` is the model's base-10 log-probability of
    the text, ``base_score`` that of single words with half a count added to each.
    """

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        for chunk in text_chunks(texts, SCORED):
            token, before, offsets = tokens(chunk)
            logs, n = model.logs(token, before)
            base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            # Every document has at least its end mark, so no sum is over nothing.
            parts.append((np.diff(offsets), *(np.add.reduceat(x, offsets[:-1]) for x in ((n > 0).astype(np.int64), base, logs))))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(x)) for x in zip(*parts)], ["n_tokens", "n_known", "base_score", "score"]
        )

    return scored(text)
