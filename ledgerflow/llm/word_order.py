"""How surprising the words of a text are, each after the one before it.

A model of word pairs is counted over all documents and kept in files that workers map
into memory (see :mod:`ledgerflow.llm.lm_scoring`). It grows with the corpus: the more
text, the more words are common enough to have pairs of their own. What counts as common
rises with the square root of the text, so that the pairs these words can form grow in
proportion to it. All other words share one place, within which each of them is equally
likely; every word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import lm_scoring as L
from ledgerflow.llm.arrays import Chunk, text_chunks
from ledgerflow.session import new_work_dir

# A word has pairs of its own if it occurs this often, times the root of the number of all
# words; the place of other words.
COMMON, RARE = 0.1, np.int64(3_037_000_493_165_411_201)


@lru_cache(maxsize=4)
def _names(files: tuple[str, ...]) -> np.ndarray:
    """The stored common words in order; they grow with the root of the text only."""
    return np.unique(np.concatenate([np.array([RARE]), *[L.opened(x, "pairs")[0] for x in files]]))


@dataclass
class Vocabulary:
    """The common words; ``n_rare`` different words are rarer."""

    words: L.Level
    n_rare: int

    def tokens(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :func:`lm_scoring.tokens`, with rare words put in their common place.

        Common words are numbered instead of hashed, so that their pairs take little room.
        The numbers stand in the upper bits, which spreads them over all shards.
        """
        token, before, offsets = L.tokens(chunk)
        names = _names(tuple(self.words.files.values()))
        at = np.minimum(np.searchsorted(names, token), len(names) - 1)
        token = np.where(names[at] == token, at << (64 - len(names).bit_length()), RARE)
        begins = before == L.BEGIN
        return token, np.where(begins, before, np.r_[L.BEGIN, token[:-1]]), offsets


def _count_words(texts: DataFrame) -> DataFrame:
    """``key``, ``n``: words counted in parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(x) for x in zip(*found))
            names, at = np.unique(keys, return_inverse=True)
            return names, np.bincount(at, n, len(names)).astype(np.int64)

        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                found.append(np.unique(L.tokens(chunk)[0], return_counts=True))
                if len(found) > 64:
                    found = [merged()]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long")


def _vocabulary(texts: DataFrame) -> Vocabulary:
    spark = texts.sparkSession
    folder = new_work_dir(spark, "common-words")
    bits = max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    counted = _count_words(texts).groupBy("key").agg(F.sum("n").alias("n"))
    common = F.col("n") >= COMMON * F.sqrt(counted.agg(F.sum("n")).scalar())
    kept = (
        counted.groupBy(F.when(common, F.col("key")).otherwise(F.lit(int(RARE))).alias("key"))
        .agg(F.sum(F.when(common, F.col("n")).otherwise(1)).alias("n"))
        .repartition(F.shiftright("key", 64 - bits)).sortWithinPartitions("key")
    )

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            keys, n = (np.concatenate(x) for x in zip(*parts))
            borders = L.shard_borders(keys, bits)
            for start, end in zip(borders[:-1], borders[1:]):
                yield L.write_shard(folder, "pairs", bits, [keys[start:end], n[start:end]])

    words = L.Level.of("pairs", kept.mapInArrow(store, L.LISTED).collect(), bits)
    return Vocabulary(words, int(words.find(np.array([RARE]))[0][0]))


@dataclass
class WordOrder:
    """A trained model, and the mean and spread of a word's surprise in each language."""

    vocabulary: Vocabulary
    pairs: L.PairModel
    expected: dict[str, tuple[float, float]]

    def surprise(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words and end marks of each document, the sum of their surprises
        (negative logarithms) and of the squares of these."""
        token, before, offsets = self.vocabulary.tokens(chunk)
        found = -np.log(10) * self.pairs.logs(token, before)[0]
        found += np.where(token == RARE, np.log(max(self.vocabulary.n_rare, 1)), 0)
        return np.diff(offsets), np.add.reduceat(found, offsets[:-1]), np.add.reduceat(found**2, offsets[:-1])


def train(documents: DataFrame, text: str = "text", language: str = "lang") -> WordOrder:
    """Count all documents, then measure what is usual in each language."""
    vocabulary = _vocabulary(documents.select(text))
    model = WordOrder(vocabulary, L.train(documents.sparkSession, documents, text, vocabulary.tokens), {})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0), L.SCORED):
                n, total, squares = model.surprise(chunk)
                own = batch.column(1).slice(chunk.first, chunk.last - chunk.first).fill_null("")
                yield pa.RecordBatch.from_arrays(
                    [own, *[pa.array(x.astype(float)) for x in (n, total, squares)]], ["language", "n", "total", "squares"]
                )

    measured = documents.select(text, language).mapInArrow(measure, "language string, n double, total double, squares double")
    for row in measured.groupBy("language").agg(*[F.sum(x).alias(x) for x in ("n", "total", "squares")]).collect():
        mean = row.total / row.n
        model.expected[row.language] = mean, float(np.sqrt(max(row.squares / row.n - mean**2, 0)))
    return model
