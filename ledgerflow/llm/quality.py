"""Document quality rules: simple word rules and n-gram perplexity bands.

Two models judge a text, both with modified Kneser-Ney smoothing. A model of word pairs
grows with the corpus and tells text whose words don't follow one another as usual (see
:mod:`ledgerflow.llm.word_order`). A character model of each language, with modified Kneser-Ney smoothing, is
counted over all documents. Characters are folded into 64 symbols, so a
language has at most 2**24 different 4-grams however large the corpus (tens of
thousands in practice), and the model can be sent to every task.

A document's perplexity is compared with what the model expects of its language.
Text far below is made of fixed pieces (markup, filler, endless symbols), text
far above isn't in the language at all. The shorter a text, the more its
perplexity may stray, so both bands widen with the inverse root of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import lm_scoring, word_order
from ledgerflow.llm.arrays import IS_SPACE, Chunk, distinct, mix, seen_before, span_hashes, sums, text_chunks, words

ORDER, SYMBOLS = 4, 64
# A document is rejected below (1 - LOWER) or above (1 + UPPER) times the
# entropy of its language, less or more STRAY standard errors.
LOWER, UPPER, STRAY = 0.05, 0.75, 1.5
# The same for the surprise of its words.
WORDS_LOWER, WORDS_UPPER, WORDS_STRAY = 0.15, 0.1, 3.0
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

VERDICT_TYPE = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,perplexity:double,word_perplexity:double,kept:boolean>"
)


def _symbols() -> np.ndarray:
    """Symbol of each byte: a-z, A-Z, then digits, space, . , ! others, and the
    bytes of characters beyond ASCII by their last bits."""
    table = np.full(256, 57, np.uint32)
    table[97:123], table[65:91] = np.arange(26), 26 + np.arange(26)
    table[48:58], table[IS_SPACE] = 52, 53
    table[ord(".")], table[ord(",")], table[ord("!")] = 54, 55, 56
    table[128:] = 58 + np.arange(128) % 6
    return table


SYMBOL = _symbols()


def ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-gram that ends at each byte, and the document it lies in (-1
    where it would begin in an earlier document)."""
    symbol = SYMBOL[chunk.data]
    packed = symbol.copy()
    for back in range(1, ORDER):
        packed[back:] += symbol[:-back] * np.uint32(SYMBOLS**back)
    sizes = np.diff(chunk.offsets)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    for back in range(ORDER - 1):
        at = chunk.offsets[:-1][sizes > back] + back
        owner[at] = -1
    return packed, owner


def count_ngrams(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each n-gram occurs in each language, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, counts = (np.concatenate(x) for x in zip(*found))
            unique, at = np.unique(keys, return_inverse=True)
            return unique, np.bincount(at, counts, len(unique)).astype(np.int64)

        for batch in batches:
            own = np.array([names.setdefault(x or "", len(names)) for x in batch.column(1).to_pylist()], np.uint64)
            for chunk in text_chunks(batch.column(0)):
                packed, owner = ngrams(chunk)
                inside = owner >= 0
                keys = own[chunk.first : chunk.last][owner[inside]] * np.uint64(SYMBOLS**ORDER) + packed[inside]
                found.append(np.unique(keys, return_counts=True))
                if len(found) > 32:
                    found = [merged()]
        keys, counts = merged()
        listed = np.array([*names, ""], object)
        yield pa.RecordBatch.from_arrays([
            pa.array(listed[(keys // np.uint64(SYMBOLS**ORDER)).astype(np.int64)], pa.string()),
            pa.array((keys % np.uint64(SYMBOLS**ORDER)).astype(np.int64)), pa.array(counts),
        ], ["language", "ngram", "n"])

    counted = documents.select(text, language).mapInArrow(count, "language string, ngram long, n long")
    return counted.groupBy("language", "ngram").agg(F.sum("n").alias("n"))


def language_key(language: str | None) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest((language or "").encode()))


@dataclass
class Level:
    """n-grams of one order: sorted hashes, log-probability of the last symbol,
    and the log-weight left to shorter n-grams after this one as a context."""

    keys: np.ndarray
    logs: np.ndarray
    weights: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class LanguageModels:
    """Modified Kneser-Ney models of the characters of all languages in sorted hash
    arrays, and the model of their words."""

    def __init__(self, counts: pa.Table, words: word_order.WordOrder):
        self.words = words
        parts: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(ORDER)]
        self.expected: dict[str, tuple[float, float]] = {}
        languages = counts["language"].to_numpy(zero_copy_only=False)
        ngram, n = counts["ngram"].to_numpy(), counts["n"].to_numpy()
        for language in sorted(set(languages)):
            own = languages == language
            order = np.argsort(ngram[own])
            grams, times = ngram[own][order], n[own][order]
            levels = self._smoothed(grams, times)
            for part, (g, logs, weights) in zip(parts, levels):
                part.append((mix(language_key(language) + g.astype(np.uint64)), logs, weights))
            logs = levels[-1][1]
            mean = -np.average(logs, weights=times)
            self.expected[language] = mean, float(np.sqrt(np.average((logs + mean) ** 2, weights=times)))
        self.levels = []
        for part in parts:
            keys, logs, weights = (np.concatenate(x) for x in zip(*part)) if part else (np.zeros(1, np.uint64), np.zeros(1), np.zeros(1))
            order = np.argsort(keys)
            self.levels.append(Level(keys[order], logs[order], weights[order]))

    @staticmethod
    def _smoothed(grams: np.ndarray, times: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Interpolated log-probabilities of each order, shortest first."""
        counted = [(grams, times)]
        for order in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts once for each symbol seen before it.
            counted.insert(0, np.unique(counted[0][0] % SYMBOLS**order, return_counts=True))
        levels, lower = [], None
        for g, c in counted:
            ones, twos, threes, fours = (max(int((c == k).sum()), 1) for k in (1, 2, 3, 4))
            y = ones / (ones + 2 * twos)
            off = np.clip([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes], 0.01, [1, 1, 2, 3])
            off = np.minimum(off[np.minimum(c, 3)], c * 0.99)
            context, at = np.unique(g // SYMBOLS, return_inverse=True)
            total, saved = np.bincount(at, c), np.bincount(at, off)
            if lower is None:
                base = 1 / SYMBOLS
            else:
                base = np.exp(lower[1][np.searchsorted(lower[0], g % SYMBOLS ** len(levels))])
                weights = np.zeros(len(lower[0]))
                weights[np.searchsorted(lower[0], context)] = np.log(saved / total)
                levels[-1] = (lower[0], lower[1], weights)
            lower = (g, np.log((c - off + saved[at] * base) / total[at]))
            levels.append((*lower, np.zeros(len(g))))
        return levels

    def logs(self, packed: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Log-probability of each n-gram's last symbol after the others."""
        at, back = distinct(language + packed)
        return self._logs(packed[at].astype(np.uint64), language[at], ORDER)[back]

    def _logs(self, grams: np.ndarray, language: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.full(len(grams), -np.log(SYMBOLS))
        level = self.levels[order - 1]
        at, known = level.find(mix(language + grams))
        found = level.logs[at]
        new = np.flatnonzero(~known)
        if len(new):
            found[new] = self._logs(grams[new] % np.uint64(SYMBOLS ** (order - 1)), language[new], order - 1)
            if order > 1:
                context = self.levels[order - 2]
                at, known = context.find(mix(language[new] + grams[new] // np.uint64(SYMBOLS)))
                found[new] += np.where(known, context.weights[at], 0)
        return found


def train(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModels:
    """Count all documents and build the models of their languages."""
    return LanguageModels(count_ngrams(documents, text, language).toArrow(), word_order.train(documents, text, language))


def word_rules(chunk: Chunk) -> dict[str, np.ndarray]:
    """Word and line counts of each document of a chunk."""
    starts, ends, firsts = words(chunk)
    n_words = np.diff(firsts)
    heads = ((chunk.data & 0xC0) != 0x80) & ~IS_SPACE[chunk.data]
    salt = mix(np.arange(len(n_words), dtype=np.uint64) + np.uint64(1))

    breaks = np.zeros(len(chunk.data) + 1, bool)
    breaks[1:] = chunk.data == 10
    breaks[chunk.offsets[:-1][chunk.offsets[:-1] < chunk.offsets[-1]]] = True
    line = np.flatnonzero(breaks[: len(chunk.data)])
    last = np.append(line[1:], len(chunk.data))[: len(line)]
    # A line's own text ends before its line break, if it has one.
    last = last - ((chunk.data[last - 1] == 10) if len(line) else 0)
    worded = np.searchsorted(starts, np.maximum(last, line)) > np.searchsorted(starts, line)
    line, last = line[worded], last[worded]
    owner = np.searchsorted(chunk.offsets, line, side="right") - 1
    repeated = seen_before(span_hashes(chunk.data, line, last) ^ salt[owner])

    spelled = span_hashes(chunk.data, starts, ends)
    owner_of_word = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(max(len(spelled) - WINDOW + 1, 0))
    at = at[owner_of_word[at] == owner_of_word[at + WINDOW - 1]]
    window = span_hashes(spelled, at, at + WINDOW) ^ salt[owner_of_word[at]]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    again = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
    covered = np.zeros(len(spelled) + 1, np.int64)
    covered += np.bincount(again, minlength=len(covered)) - np.bincount(again + WINDOW, minlength=len(covered))
    return {
        "n_words": n_words,
        "word_chars": sums(heads, chunk.offsets),
        "n_symbols": sums(IS_SYMBOL[chunk.data], chunk.offsets),
        "n_dup_lines": np.bincount(owner[repeated], minlength=len(n_words)),
        "n_repeat_words": sums(np.cumsum(covered)[:-1] > 0, firsts),
    }


def outside(
    entropy: np.ndarray, number: np.ndarray, expected: np.ndarray, lower: float, upper: float, stray: float
) -> np.ndarray:
    """Whether means of ``number`` values lie outside the band around what is expected."""
    mean, spread = expected.T
    with np.errstate(invalid="ignore", divide="ignore"):
        off = stray * spread / np.sqrt(number)
        return (entropy < (1 - lower) * mean - off) | (entropy > (1 + upper) * mean + off)


def judge(texts: pa.Array, languages: pa.Array, models: LanguageModels) -> pa.StructArray:
    names = [x or "" for x in languages.to_pylist()]
    keys = np.array([language_key(x) for x in names], np.uint64)
    expected, usual = (
        np.array([known.get(x, (np.nan, np.nan)) for x in names]).reshape(-1, 2)
        for known in (models.expected, models.words.expected)
    )
    surprises = [models.words.surprise(chunk) for chunk in text_chunks(texts, lm_scoring.SCORED)]
    n_tokens, total = (np.concatenate([x[i] for x in surprises] or [np.zeros(0)]) for i in (0, 1))
    by_word = total / n_tokens
    parts = []
    for chunk in text_chunks(texts):
        found = word_rules(chunk)
        packed, owner = ngrams(chunk)
        inside = owner >= 0
        owner = owner[inside]
        number = np.bincount(owner, minlength=chunk.last - chunk.first)
        logs = models.logs(packed[inside], keys[chunk.first : chunk.last][owner])
        with np.errstate(invalid="ignore", divide="ignore"):
            entropy = -np.bincount(owner, logs, len(number)) / number
        own = slice(chunk.first, chunk.last)
        odd = outside(entropy, number, expected[own], LOWER, UPPER, STRAY)
        odd |= outside(by_word[own], n_tokens[own], usual[own], WORDS_LOWER, WORDS_UPPER, WORDS_STRAY)
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        parts.append({**found, "base_failed": failed, "perplexity": np.exp(entropy),
                      "word_perplexity": np.exp(by_word[own]), "kept": ~failed & ~odd})
    fields = {
        **dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), pa.int64()),
        "base_failed": pa.bool_(), "perplexity": pa.float64(), "word_perplexity": pa.float64(), "kept": pa.bool_(),
    }
    columns = [
        pa.array(np.concatenate([x[name] for x in parts]) if parts else [], kind, from_pandas=True)
        for name, kind in fields.items()
    ]
    return pa.StructArray.from_arrays(columns, list(fields))


def verdict(text: Column, language: Column, models: LanguageModels) -> Column:
    """Counts, perplexity and verdict of each text, as one struct.

    ``base_failed`` is true for fewer than 10 words, or if over a fifth of the
    words lie in 5-word windows that occur more than once. ``kept`` also asks for
    both perplexities, of characters and of words, to lie within the bands of the
    language. A null text has no words; a text too short for one n-gram has a null
    perplexity of characters. A null language is a language of its own, one without a
    model has no bands.
    """
    from pyspark.sql import SparkSession

    sent = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf(VERDICT_TYPE)
    def judged(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return judge(texts, languages, sent.value)

    return judged.asNondeterministic()(text, language)
