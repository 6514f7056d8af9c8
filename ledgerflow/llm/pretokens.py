"""Splitting text into the pre-tokens of a byte-level BPE vocabulary.

The split is the one these vocabularies were made with::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is found for many documents at once from the class of every code point:
letters, numbers, white space and the rest.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from ledgerflow.llm.arrays import Chunk, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)


@cache
def code_point_classes() -> np.ndarray:
    """The class of every Unicode code point, as the tokenizers library has it.

    Libraries follow different Unicode versions; where two of them disagree,
    the tokenizers library is asked.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000]
    every = "".join(map(chr, points))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for found in regex.finditer(pattern, every):
            classes[points[found.start() : found.end()]] = kind
    kinds = {"L": LETTER, "N": NUMBER}
    older = np.array([kinds.get(unicodedata.category(c)[0], OTHER) for c in every], np.uint8)
    unsure = points[(older != classes[points]) & (classes[points] != SPACE)]
    split = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
    borders = {start for _, (start, _) in split("".join(f"\n1{chr(c)}\na{chr(c)}" for c in unsure))}
    for i, c in enumerate(unsure):
        number, letter = 6 * i + 2 not in borders, 6 * i + 5 not in borders
        classes[c] = NUMBER if number else LETTER if letter else OTHER
    return classes


@dataclass
class Pretokens:
    """Pre-token ``i`` is ``text[starts[i]:ends[i]]``; document ``d`` has those
    from ``firsts[d]`` to ``firsts[d + 1]``. ``special`` holds the id of an
    added token, or -1. ``offsets`` are the documents' starts in code points."""

    text: str
    points: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    special: np.ndarray

    def keys(self) -> np.ndarray:
        return span_hashes(self.points, self.starts, self.ends)


def pretokens(chunk: Chunk, added: dict[str, int]) -> Pretokens:
    """Split the chunk's documents; strings of ``added`` stand alone."""
    text = chunk.data.tobytes().decode("utf-8", "replace")
    heads = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum((chunk.data & 0xC0) != 0x80, out=heads[1:])
    return split_text(text, heads[chunk.offsets], added)


def split_text(text: str, offsets: np.ndarray, added: dict[str, int]) -> Pretokens:
    """Split ``text``, whose documents start at ``offsets`` (the last is its end)."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    marks, spans = [offsets], []
    if added:
        for found in regex.finditer("|".join(map(regex.escape, added)), text):
            document = np.searchsorted(offsets, found.start(), side="right")
            if found.end() <= offsets[document]:
                spans.append((found.start(), found.end(), added[found[0]]))
        marks.append(np.array([x for a, b, _ in spans for x in (a, b)], np.int64))
    edge = np.zeros(n + 1, bool)
    edge[np.concatenate(marks)] = True

    kind = code_point_classes()[points]
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white space before other text stands apart; a plain space joins
    # what follows it.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n])
    start[last] = True
    start[last + 1] = points[last] != 32
    # Contractions: an apostrophe that starts a pre-token takes these endings.
    quote = np.flatnonzero((points == 39) & start[:n])
    quote = quote[quote + 1 < n]
    quote = quote[~edge[quote + 1]]
    one = np.isin(points[quote + 1], [ord(c) for c in "stmd"])
    after = np.minimum(quote + 2, n - 1) if n else quote
    pair = points[quote + 1].astype(np.int64) << 32 | points[after]
    two = np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & (quote + 2 < n) & ~edge[after]
    for found, size in ((quote[one], 2), (quote[two], 3)):
        for inner in range(1, size):
            start[found + inner] = False
        start[found + size] = True
    for a, b, _ in spans:
        start[a + 1 : b] = False

    starts = np.flatnonzero(start[:n])
    special = np.full(len(starts), -1, np.int64)
    if spans:
        special[np.searchsorted(starts, [a for a, _, _ in spans])] = [i for _, _, i in spans]
    return Pretokens(
        text, points, offsets, starts, np.append(starts[1:], n).astype(np.int64)[: len(starts)],
        np.searchsorted(starts, offsets), special,
    )
