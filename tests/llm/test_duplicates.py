"""Near-duplicate operators and quality rules against plain versions. All texts
are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import line_dedup, quality, simhash

WORD = r"[^\x20\x09-\x0D]+"


def lines_removed(rows, threshold=0.8):
    lines, removed = [], set()
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for number, line in enumerate((text or "").split("\n")):
            w = re.findall(WORD, line)
            if w:
                own = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}
                if any(len(own & x) >= threshold * len(own | x) - 1e-9 for x in lines):
                    removed.add((doc, number))
                lines.append(own)
    return removed


def near_lines(seed):
    rng = random.Random(seed)
    base = [[rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(30)] for _ in range(4)]
    rows = []
    for doc in range(100):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                words[rng.randrange(30)] = rng.choice("xyz") + str(rng.randrange(99))
            lines.append(" ".join(words[:rng.choice([30, 30, 28, 4, 0])]))
        rows.append((doc, "\n".join(lines)))
    return [*rows, (500, None), (501, ""), (None, rows[0][1]), (502, "\n\n")]


def test_removed_lines_are_exactly_those_with_an_earlier_match(spark):
    rows = near_lines(4)
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_id", F.lit(1))
    assert {tuple(r) for r in line_dedup.repeated_lines(spark, documents).collect()} == lines_removed(rows)
    left = line_dedup.drop_repeated_lines(spark, documents)
    assert left.columns == documents.columns and left.count() == len(rows)


def test_fingerprint_bits():
    import pyarrow as pa

    texts = ["", None, "One", "a  B\tc", " ".join(f"w{i % 7}é" for i in range(600)), "x y z\nx y z"]
    for text, got in zip(texts, np.concatenate([simhash.fingerprints(c, 3) for c in simhash.text_chunks(pa.array(texts))])):
        w = re.findall(WORD, (text or "").lower())
        runs = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        assert int(got) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_within_the_radius_is_linked(spark):
    rng, values = random.Random(5), []
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(50):
            value = centre
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            values.append(value)
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            group[i] = min(group[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 3)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    prints = spark.createDataFrame(signed, "doc_id long, print long")
    for bucket in (simhash.BUCKET, 5):
        got = simhash.near_duplicates(spark, prints, 3, bucket).orderBy("doc_id").collect()
        assert [r.component_id for r in got] == group


def test_word_rules_and_verdicts(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "#1", "|"]) + rng.choice(["", "\n"]) for _ in range(n))
             for n in (0, 3, 9, 10, 50, 200)] + [None, "same line\nsame line\n same line", "é " * 40, "||| " * 30]
    rows = spark.createDataFrame([(i, t, None if i == 3 else "en") for i, t in enumerate(texts)], "i int, text string, lang string")
    got = rows.select("i", quality.verdict(F.col("text"), F.col("lang"), quality.train(rows)).alias("v")).orderBy("i").collect()
    for text, row in zip(texts, got):
        text = text or ""
        w = re.findall(WORD, text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 5)}
        seen, again = defaultdict(int), 0
        for line in text.split("\n"):
            again += bool(re.search(WORD, line)) and seen[line] > 0
            seen[line] += 1
        v = row.v
        assert (v.n_words, v.word_chars, v.n_dup_lines, v.n_repeat_words) == (len(w), sum(map(len, w)), again, len(repeated))
        assert v.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert line_dedup.drop_repeated_lines(spark, empty).count() == 0
    assert simhash.keep_one_of_each(spark, empty).count() == 0
    assert quality.train(empty).expected == {}
