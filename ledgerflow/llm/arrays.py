"""Text columns of Arrow batches as flat numpy arrays.

The text operators work on many documents at once: one flat array of bytes or
code points, and the offsets at which each document starts. A batch is cut
into chunks of about ``CHUNK`` bytes of whole documents, so working memory
follows the chunk (or the longest single document), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 19
# ASCII white space: space and \t \n \v \f \r.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# An odd multiplier has an inverse modulo 2**64, which lets the hash of any
# span be read from one running sum.
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Chunk:
    """Documents ``first`` to ``last - 1`` of a batch; document ``i`` is
    ``data[offsets[i]:offsets[i + 1]]`` of the UTF-8 bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole documents; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, starts, values = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        lo, hi = offsets[first], offsets[last]
        yield Chunk(first, last, data[lo:hi], offsets[first : last + 1] - lo)
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE ** i`` and ``_BASE ** -i`` modulo 2**64 for ``i < n``."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * CHUNK)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all of them."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``; equal spans are equal."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and the
    index of each document's first word, with the total at the end."""
    inside = np.zeros(len(chunk.data) + 2, bool)
    np.logical_not(IS_SPACE[chunk.data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    # A word that would run on into the next document is cut at the border.
    cuts = chunk.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = finishes[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each ``i``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    if len(keys) > 1:
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, and for each element the number of its key there."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    back = np.empty(len(keys), np.int64)
    back[order] = np.cumsum(new) - 1
    return order[new], back
