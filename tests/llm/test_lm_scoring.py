"""The word-pair model against a plain Kneser-Ney version. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import lm_scoring


def split(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lower), None]


class Plain:
    """Probabilities straight from the formula, with words as keys."""

    def __init__(self, texts):
        spelled = [split(x) for x in texts]
        self.pairs = Counter(p for w in spelled for p in zip(["begin mark", *w], w))
        self.n = Counter(w for x in spelled for w in x)
        self.before = Counter(b for _, b in self.pairs)
        self.after = defaultdict(list)
        for (a, _), n in self.pairs.items():
            self.after[a].append(n)
        self.pair_off, self.word_off = (self.off(x.values()) for x in (self.pairs, self.before))

    @staticmethod
    def off(counts):
        t = [sum(c == k for c in counts) for k in range(5)]
        if not all(t[1:]):
            return [0, 0.5, 1, 1.5]
        y = t[1] / (t[1] + 2 * t[2])
        return [0] + [min(max(k - (k + 1) * y * t[k + 1] / t[k], 0), k) for k in (1, 2, 3)]

    def probability(self, a, b):
        single = 1 / (len(self.n) + 1)
        if self.pairs:
            saved = sum(self.word_off[min(c, 3)] for c in self.before.values())
            single = (self.before[b] - self.word_off[min(self.before[b], 3)] + saved * single) / len(self.pairs)
        if a not in self.after:
            return single
        saved, n = sum(self.pair_off[min(c, 3)] for c in self.after[a]), self.pairs[a, b]
        return (n - self.pair_off[min(n, 3)] + saved * single) / sum(self.after[a])

    def score(self, text):
        words = split(text)
        known, total = sum(self.n[w] > 0 for w in words), sum(self.n.values())
        base = sum(math.log10((self.n[w] + 0.5) / (total + 0.5 * (len(self.n) + 1))) for w in words)
        return len(words), known, base, sum(math.log10(self.probability(*p)) for p in zip(["begin mark", *words], words))


def sentences(seed, n):
    """Made-up texts in which each word makes a few others likely."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words, at = [], rng.randrange(200)
        for _ in range(rng.randrange(40)):
            at = (3 * at + rng.choice([1, 1, 1, 5, 50])) % 200
            words.append(rng.choice(["w", "W"]) + str(at))
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


@pytest.mark.parametrize("training", [[], [None], ["a b a b c"], sentences(1, 400) + [None, "", "long" * 30_000, "É é"]])
def test_scores_equal_the_plain_model(spark, training):
    model = lm_scoring.train(spark, spark.createDataFrame([(x,) for x in training], "text string").repartition(3))
    plain = Plain(training)
    assert (model.tokens, model.vocabulary) == (sum(plain.n.values()), len(plain.n))
    asked = [*sentences(2, 60), None, "", "unseen words", "a b", "long" * 30_000, "é É " * 20_000]
    got = spark.createDataFrame([(x,) for x in asked], "text string").select("text", lm_scoring.score(F.col("text"), model).alias("x"))
    for text, found in got.collect():
        assert tuple(found) == pytest.approx(plain.score(text), rel=1e-9)


def test_order_of_words_matters_on_held_out_texts(spark):
    model = lm_scoring.train(spark, spark.createDataFrame([(x,) for x in sentences(3, 2000)], "text string"))
    rng, rows = random.Random(4), []
    for text in sentences(5, 100):
        words = text.split()
        rows.append(("as written", " ".join(words)))
        rows.append(("shuffled", " ".join(rng.sample(words, len(words)))))
    scored = spark.createDataFrame(rows, "kind string, text string").select("kind", lm_scoring.score(F.col("text"), model).alias("x"))
    total = {r.kind: r for r in scored.groupBy("kind").agg(F.sum("x.score").alias("s"), F.sum("x.base_score").alias("b")).collect()}
    assert total["as written"].s > 0.6 * total["as written"].b
    assert total["shuffled"].s < 1.3 * total["as written"].s
    assert total["shuffled"].b == pytest.approx(total["as written"].b)
