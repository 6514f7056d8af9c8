"""Text whose words are in an unusual order is told from text of the same words."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import lm_scoring, quality, word_order
from ledgerflow.llm.arrays import text_chunks


def made_up_language(rng, n_texts):
    """Texts of 60 invented words, each of which only four others may follow."""
    names = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) + str(i) for i in range(60)]
    follows = {x: rng.sample(names, 4) for x in names}
    for _ in range(n_texts):
        text = [rng.choice(names)]
        while len(text) < 120:
            text.append(rng.choice(follows[text[-1]]))
        yield text


def test_shuffled_words_are_rejected(spark):
    rng = random.Random(3)
    texts = list(made_up_language(rng, 400))
    shuffled = [rng.sample(x, len(x)) for x in texts[:8]]
    rows = [(i, " ".join(x), "xx") for i, x in enumerate(texts + shuffled)] + [(-1, None, "xx"), (-2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = quality.train(docs)
    got = {r.doc_id: r.v for r in docs.select("doc_id", quality.verdict(F.col("text"), F.col("lang"), model).alias("v")).collect()}
    # A few texts run in circles and fail the rule on repeated words.
    failed = {i for i in range(400) if got[i].base_failed}
    assert {i for i in range(400) if not got[i].kept} == failed and len(failed) < 20
    assert [(got[i].base_failed, got[i].kept) for i in range(400, 408)] == [(False, False)] * 8
    assert not got[-1].kept and not got[-2].kept


def test_rare_words_share_one_place(spark):
    # 2,000 words and 200 end marks: from five occurrences on, a word is common.
    texts = [" ".join(["one", "two"] * 4 + ["One", f"w{i // 4}"]) for i in range(196)] + ["one " * 9 + "five"] * 4 + ["five"]
    docs = spark.createDataFrame([(x, "xx") for x in texts], "text string, lang string")
    model = word_order.train(docs)
    assert model.vocabulary.n_rare == 49
    (chunk,) = text_chunks(pa.array(["One w3 w4 five"]))
    token, before, _ = model.vocabulary.tokens(chunk)
    assert token[1] == token[2] == before[2] == word_order.RARE
    assert word_order.RARE not in (token[0], token[3], token[4])


def test_pairs_of_common_words_take_little_room(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(300 * rng.random() ** 2)}" for _ in range(200)) for _ in range(2000)]
    docs = spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1)
    vocabulary = word_order.train(docs.selectExpr("text", "'xx' AS lang")).vocabulary
    sent = lm_scoring.count_pairs(docs, "text", 3, vocabulary.tokens).collect()
    counted = [lm_scoring.unpacked(bytes(x.pairs)) for x in sent]
    assert sum(int(n.sum()) for *_, n in counted) == 201 * len(texts)
    # Every pair is sent once, in three bytes at most.
    pairs = {(shard.shard, *pair) for shard, (before, token, _) in zip(sent, counted) for pair in zip(before.tolist(), token.tolist())}
    assert len(pairs) == sum(len(n) for *_, n in counted) > 30_000
    assert sum(len(x.pairs) for x in sent) < 3 * len(pairs)
