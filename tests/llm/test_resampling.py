"""Resampling towards a target corpus against a plain version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [
        zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)
    ]


def plain(rows, target, longest, percent):
    found = [(i, *runs(text, longest)) for i, text in rows]
    source = Counter(b for *_, f in found for b in f)
    wanted = Counter(b for text in target for b in runs(text, longest)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(10_000)]
    scored = []
    for i, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((x for x in scored if x[1] >= 20), key=lambda x: (-x[4], -math.inf if x[0] is None else x[0]))
    drawn = [(*x[:1], *x[2:], k + 1) for k, x in enumerate(able[: len(able) * percent // 100])]
    rest = [(*x[:1], *x[2:], None) for x in able[len(drawn):] + [x for x in scored if x[1] < 20]]
    return drawn + rest


def texts(seed, n):
    rng = random.Random(seed)
    words = ["Apple", "bear", "été", "漢字", "x1", "a" * 60, "über", "the", "THE", "of"] + [f"w{i}" for i in range(50)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 60]))) for _ in range(n)]


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 35), (1, 100), (1, 0)])
def test_draw_equals_a_full_sort(spark, longest, percent):
    rows = list(enumerate(texts(1, 600))) + [(700, None), (701, ""), (None, "no id " * 20)] + [(702, "twice over " * 10)] * 3
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, rank int")
    target = [*texts(2, 40), None]
    got = resampling.resample(
        spark, docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=percent, longest=longest
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter(plain(rows, target, longest, percent))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(spark, none, some).collect() == []
    assert resampling.resample(spark, some, none).count() == 1


@pytest.mark.parametrize("spread", [3, 1000, 10**12])
def test_cutoff_is_found_however_values_are_tied(spark, monkeypatch, spread):
    # Small brackets, so that every way of narrowing them is taken.
    monkeypatch.setattr(resampling, "SORTED_ROWS", 20)
    values = np.random.default_rng(spread).integers(-spread, spread, 3000)
    rows = spark.createDataFrame([(int(v),) for v in values], "v long").cache()
    for k in (1, 2, 777, 1500, 2999, 3000):
        assert resampling.kth_value(rows, "v", k) == np.sort(values)[k - 1]


def test_long_spans_carry_on_check_sums():
    data = np.frombuffer(b"short " + b"long" * 40 + b" x", np.uint8)
    starts, ends = np.array([0, 6, 167, 3]), np.array([5, 166, 168, 3])
    first = np.array([0, 7, zlib.crc32(b"x"), 9], np.uint32)
    want = [zlib.crc32(data[s:e].tobytes(), int(c)) for s, e, c in zip(starts, ends, first)]
    assert resampling.crc32_on(first, data, starts, ends).tolist() == want
