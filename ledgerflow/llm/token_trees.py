"""Token counts that follow edits without encoding the whole text again.

Each document keeps a segment tree over its pre-tokens: a leaf holds the
length in code points and the number of tokens of about ``LEAF`` pre-tokens,
and every inner node the sums of its two children. An edit is found by
descending the lengths. Only the leaves it touches are split and encoded
again, with enough text around them that the split on both sides provably
stays as it was; then the sums above those leaves are updated.

A tree is two arrays, ``lengths`` and ``tokens``, of twice the number of leaf
places: node 1 is the root, node ``i`` has children ``2 i`` and ``2 i + 1``.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import text_chunks
from ledgerflow.llm.bpe import WordIds, word_ids
from ledgerflow.llm.pretokens import Pretokens, pretokens, split_text

# Pre-tokens of a leaf, and code points after a place on which its being a
# border between pre-tokens can depend besides added tokens.
LEAF, AHEAD = 64, 4

TREE_TYPE = "struct<lengths:array<int>,tokens:array<int>>"
EDITED_TYPE = "struct<text:string,lengths:array<int>,tokens:array<int>,n_tokens:int,n_encoded:long>"


class Tree:
    def __init__(self, lengths: list[int], tokens: list[int]):
        self.lengths, self.tokens = lengths, tokens
        self.places = len(lengths) // 2

    @classmethod
    def of_leaves(cls, lengths: list[int], tokens: list[int]) -> Tree:
        places = 1 << max(len(lengths) - 1, 0).bit_length()
        return cls(*(cls._sums(places, x) for x in (lengths, tokens)))

    @staticmethod
    def _sums(places: int, leaves: list[int]) -> list[int]:
        level = leaves + [0] * (places - len(leaves))
        levels = [level]
        while len(level) > 1:
            level = [a + b for a, b in zip(level[::2], level[1::2])]
            levels.append(level)
        return [0] + [x for level in reversed(levels) for x in level]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and the position where it starts."""
        node, rest = 1, position
        while node < self.places:
            node *= 2
            if rest >= self.lengths[node]:
                rest -= self.lengths[node]
                node += 1
        return node - self.places, position - rest

    def replace(self, first: int, lengths: list[int], tokens: list[int]) -> None:
        """Put new values into the leaves from ``first`` on."""
        nodes = set()
        for i, (length, n) in enumerate(zip(lengths, tokens), self.places + first):
            self.lengths[i], self.tokens[i] = length, n
            nodes.add(i // 2)
        while nodes and max(nodes):
            for i in nodes:
                self.lengths[i] = self.lengths[2 * i] + self.lengths[2 * i + 1]
                self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]
            nodes = {i // 2 for i in nodes} - {0}


def leaves(p: Pretokens, counts: np.ndarray, document: int, end: int, size: int = LEAF) -> tuple[list[int], list[int]]:
    """Lengths and token counts of runs of ``size`` pre-tokens of a document, up
    to the pre-token ``end``."""
    first = p.firsts[document]
    if end <= first:
        return [0], [0]
    heads = np.arange(first, end, size)
    return (
        np.diff(np.r_[p.starts[heads], p.ends[end - 1]]).tolist(),
        np.add.reduceat(counts[first:end], heads - first).tolist(),
    )


def token_counts(p: Pretokens, known: WordIds) -> np.ndarray:
    """Tokens of each pre-token."""
    place = known.find(p)
    return np.where(place < 0, 1, known.counts[place] if len(known.counts) else 0)


def build_trees(texts: pa.Array, known: WordIds) -> list[Tree]:
    trees = []
    for chunk in text_chunks(texts):
        p = pretokens(chunk, known.added)
        counts = token_counts(p, known)
        trees += [Tree.of_leaves(*leaves(p, counts, d, p.firsts[d + 1])) for d in range(chunk.last - chunk.first)]
    return trees


class Edited:
    """A document under edit: its text, its tree, and the code points encoded."""

    def __init__(self, text: str, tree: Tree):
        self.text, self.tree, self.encoded = text, tree, 0

    def begin(self, position: int, removed: int, inserted: str, context: int) -> None:
        """Change the text and choose the leaves to encode again."""
        position = min(max(position, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - position)
        self.first, self.start = self.tree.leaf_at(max(position - 1 - context, 0))
        # One whole pre-token before the edit keeps the split left of it as it was.
        before = self.start
        while self.first and self.start == before:
            self.first -= 1
            self.start -= self.tree.lengths[self.tree.places + self.first]
        old_end = min(position + removed + context, max(len(self.text) - 1, 0))
        self.last, last_start = self.tree.leaf_at(old_end)
        self.last = min(self.last, self.tree.places - 1)
        self.end = last_start + self.tree.lengths[self.tree.places + self.last] + len(inserted) - removed
        self.text = self.text[:position] + inserted + self.text[position + removed :]

    def region(self, ahead: int) -> str:
        return self.text[self.start : self.end + ahead]

    def finish(self, p: Pretokens, counts: np.ndarray, document: int) -> bool:
        """Take over the new leaves; False if the region must grow first."""
        base, size = p.offsets[document], self.end - self.start
        if self.end < len(self.text):
            end = int(np.searchsorted(p.starts, base + size))
            if end >= p.firsts[document + 1] or p.starts[end] != base + size:
                self.last += 1
                self.end += self.tree.lengths[self.tree.places + self.last]
                return False
        else:
            end = int(p.firsts[document + 1])
        self.encoded += size
        room, tree = self.last - self.first + 1, self.tree
        needed = end - p.firsts[document]
        if needed > 4 * LEAF * room:
            new = leaves(p, counts, document, end)
            kept = [(x[tree.places : tree.places + self.first], x[tree.places + self.last + 1 :]) for x in (tree.lengths, tree.tokens)]
            self.tree = Tree.of_leaves(*(a + x + b for (a, b), x in zip(kept, new)))
        else:
            new = leaves(p, counts, document, end, max(-(-needed // room), 1))
            tree.replace(self.first, *(x + [0] * (room - len(x)) for x in new))
        return True


def edit_all(documents: list[Edited], edits: list[list[dict]], known: WordIds) -> None:
    """Apply each document's edits in order; the next edit of every document is
    encoded in one batch."""
    context = max(map(len, known.added), default=0)
    for turn in count():
        open_ = [d for d, e in zip(documents, edits) if len(e) > turn]
        if not open_:
            return
        for document, own in zip(documents, edits):
            if len(own) > turn:
                edit = own[turn] or {}
                document.begin(edit.get("position") or 0, edit.get("removed") or 0, edit.get("inserted") or "", context)
        while open_:
            regions = [d.region(context + AHEAD) for d in open_]
            p = split_text("".join(regions), np.cumsum([0, *map(len, regions)]), known.added)
            counts = token_counts(p, known)
            open_ = [d for i, d in enumerate(open_) if not d.finish(p, counts, i)]


def token_tree(text: Column, vocabulary_path: str) -> Column:
    """The segment tree of a text column; null is empty text.

    ``vocabulary_path`` is a byte-level BPE vocabulary file of the tokenizers
    library that every executor can open.
    """

    @F.arrow_udf(TREE_TYPE)
    def built(texts: pa.Array) -> pa.Array:
        trees = build_trees(texts, word_ids(vocabulary_path))
        return pa.StructArray.from_arrays(
            [pa.array([x.lengths for x in trees], pa.list_(pa.int32())), pa.array([x.tokens for x in trees], pa.list_(pa.int32()))],
            ["lengths", "tokens"],
        )

    return built.asNondeterministic()(text)


def apply_edits(text: Column, tree: Column, edits: Column, vocabulary_path: str) -> Column:
    """The text after its edits, the updated tree, and the new token count.

    ``edits`` is an array of structs ``position``, ``removed`` (both in code
    points) and ``inserted``, applied one after another. Positions beyond the
    text mean its end; null fields mean nothing, a null array no edits.
    ``n_encoded`` is the number of code points that were encoded again.
    """

    @F.arrow_udf(EDITED_TYPE)
    def edited(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        documents = [
            Edited(text or "", Tree(tree["lengths"], tree["tokens"])) for text, tree in zip(texts.to_pylist(), trees.to_pylist())
        ]
        edit_all(documents, [x or [] for x in edits.to_pylist()], word_ids(vocabulary_path))
        return pa.StructArray.from_arrays(
            [
                pa.array([x.text for x in documents], pa.string()),
                pa.array([x.tree.lengths for x in documents], pa.list_(pa.int32())),
                pa.array([x.tree.tokens for x in documents], pa.list_(pa.int32())),
                pa.array([x.tree.tokens[1] for x in documents], pa.int32()),
                pa.array([x.encoded for x in documents], pa.int64()),
            ],
            ["text", "lengths", "tokens", "n_tokens", "n_encoded"],
        )

    return edited.asNondeterministic()(text, tree, edits)
