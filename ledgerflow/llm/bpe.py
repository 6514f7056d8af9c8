"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

Text repeats its words, so each task keeps the ids of the words it has met and
only new words are merged. The symbols of all new words stand in one flat
array. Every round looks up the rank of each adjacent pair by binary search
over the sorted pair keys, merges each word's lowest-ranked pair wherever it
occurs, and leaves out words that have no pair left.

Ids equal those of the tokenizers library for a byte-level vocabulary file
whose merges only build on earlier ones, as trained vocabularies do.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import Chunk, text_chunks
from ledgerflow.llm.pretokens import Pretokens, pretokens

# Distinct words a task remembers before it starts afresh (about 60 MB), and
# slots of the direct table that finds most of them without a search.
REMEMBERED, SLOTS = 1_000_000, 1 << 20
NO_RANK = np.int64(1) << 40


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        self.added = {x["content"]: x["id"] for x in content["added_tokens"]}
        to_byte = _byte_characters()
        self.size = 1 + max([*ids.values(), *self.added.values()])
        spelled = [b""] * self.size
        for token, i in ids.items():
            if token not in self.added:
                spelled[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            spelled[i] = token.encode()
        self.lengths = np.array([len(x) for x in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.of_byte[b] = ids[c]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NO_RANK)

    def encode_words(self, spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of each."""
        symbols = self.of_byte[np.frombuffer(b"".join(spelled), np.uint8)]
        word = np.repeat(np.arange(len(spelled)), [len(x) for x in spelled])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1] * self.size + symbols[1:]), NO_RANK)
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[heads, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, heads), size)
            over = lowest == NO_RANK
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, rank, lowest = (x[~over] for x in (symbols, word, rank, lowest))
                if not len(symbols):
                    break
            # In a run such as "aaa" every second match is taken, from the left.
            at = np.flatnonzero(rank == lowest)
            run = np.r_[True, (at[1:] != at[:-1] + 1) | (word[at[1:]] != word[at[:-1]])]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(spelled), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(word, minlength=len(spelled))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` spell."""
        return spans(self.bytes, self.starts[ids], self.lengths[ids])


def spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every span, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class WordIds:
    """Ids of the words met so far, found by the words' 64-bit hashes."""

    def __init__(self, encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], added: dict[str, int],
                 remembered: int = REMEMBERED):
        self.encode_words, self.added, self.remembered = encode_words, added, remembered
        self.forget()

    def forget(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.slot_keys, self.slot_places = np.zeros(SLOTS, np.uint64), np.full(SLOTS, -1)

    def find(self, p: Pretokens) -> np.ndarray:
        """Place of each pre-token in ``starts`` and ``counts``; -1 for added tokens."""
        if len(self.keys) > self.remembered:
            self.forget()
        keys = p.keys()
        slots = keys % np.uint64(SLOTS)
        place = np.where((self.slot_keys[slots] == keys) & (p.special < 0), self.slot_places[slots], -1)
        rest = np.flatnonzero((place < 0) & (p.special < 0))
        if len(rest):
            place[rest] = self.search(p, keys[rest], rest)
            self.slot_keys[slots[rest]], self.slot_places[slots[rest]] = keys[rest], place[rest]
        return place

    def search(self, p: Pretokens, keys: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Places of the pre-tokens ``which``, whose new words are encoded first."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            fresh, first = np.unique(keys[new], return_index=True)
            first = which[new][first]
            words = [p.text[a:b].encode() for a, b in zip(p.starts[first].tolist(), p.ends[first].tolist())]
            ids, counts = self.encode_words(words)
            where = np.searchsorted(self.keys, fresh)
            self.places = np.insert(self.places, where, len(self.counts) + np.arange(len(fresh)))
            self.keys = np.insert(self.keys, where, fresh)
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
            self.counts, self.ids = np.r_[self.counts, counts], np.r_[self.ids, ids]
            at = np.searchsorted(self.keys, keys)
        return self.places[at]

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunk's documents one after another, and where each starts."""
        p = pretokens(chunk, self.added)
        place = self.find(p)
        special = place < 0
        if special.any():
            pool = np.r_[self.ids, p.special[special].astype(np.int32)]
            starts = np.where(special, len(self.ids) + np.cumsum(special) - 1, self.starts[place] if len(self.starts) else 0)
            counts = np.where(special, 1, self.counts[place] if len(self.counts) else 0)
        else:
            pool, starts, counts = self.ids, self.starts[place], self.counts[place]
        total = np.r_[0, np.cumsum(counts)]
        return spans(pool, starts, counts), total[p.firsts]


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    """The words met by this Python worker, kept from task to task."""
    loaded = vocabulary(path)
    return WordIds(loaded.encode_words, loaded.added)


def encode_array(texts: pa.Array, known: WordIds) -> pa.Array:
    """Token ids of every text; null is empty."""
    ids, starts, total = [], [np.zeros(1, np.int64)], 0
    for chunk in text_chunks(texts):
        part, offsets = known.encode(chunk)
        ids.append(part)
        starts.append(offsets[1:] + total)
        total += len(part)
    values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32())
    return pa.ListArray.from_arrays(pa.array(np.concatenate(starts), pa.int32()), values)


def encode(text: Column, vocabulary_path: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text has none.

    ``vocabulary_path`` is a tokenizers JSON file that every executor can open.
    Strings of the file's added tokens become those tokens.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return encode_array(texts, word_ids(vocabulary_path))

    # Spark would otherwise repeat the work wherever the column is used.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text that an ``array<int>`` column of token ids spells.

    Added tokens are spelled out; a null array is empty text. Byte sequences
    that aren't UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        loaded, texts = vocabulary(vocabulary_path), []
        lists = lists.fill_null([])
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        for first, last in zip(offsets[:-1], offsets[1:]):
            texts.append(loaded.decode(values[first:last]).tobytes().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return decoded.asNondeterministic()(ids)
