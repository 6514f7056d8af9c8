"""Token operators against the tokenizers library. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, packed_ids, token_trees

LETTERS = "aabB 12\n\t  ''''stredvlm.,!é \u00a0\u3000٣漢😀"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(seed, number=120):
    rng = random.Random(seed)
    found = ["".join(rng.choice(LETTERS) for _ in range(rng.choice([0, 1, 3, 30, 200]))) for _ in range(number)]
    return [*found, None, "", "a" * 5000, "<|endoftext|>", "x<|endoftext|>'s", "<|endof", "text|> we'll 'street"]


def expected(path, documents):
    library = Tokenizer.from_file(path)
    return [x.ids for x in library.encode_batch([t or "" for t in documents], add_special_tokens=False)]


def test_encoding_equals_the_library_and_decodes_back(spark, path):
    documents = texts(1)
    rows = spark.createDataFrame(list(enumerate(documents)), "i int, text string")
    encoded = rows.select("i", bpe.encode(F.col("text"), path).alias("ids"))
    got = encoded.select("i", "ids", bpe.decode(F.col("ids"), path).alias("back")).orderBy("i").collect()
    assert [r.ids for r in got] == expected(path, documents)
    assert [r.back for r in got] == [t or "" for t in documents]


def test_stored_ids_are_read_back_in_document_order(spark, path, tmp_path):
    documents = texts(2)
    rows = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(documents)], "doc_id long, text string")
    packed_ids.write_token_ids(rows.orderBy(F.rand(3)), str(tmp_path / "ids"), path, shard_ids=500)
    got = packed_ids.read_token_ids(spark, str(tmp_path / "ids")).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    ids = [np.array([*x, 0], "<u4") for x in expected(path, documents)]
    assert [zlib.crc32(r.ids) for r in got] == [zlib.crc32(x.tobytes()) for x in ids]
    assert [r.start for r in got] == list(np.cumsum([0, *map(len, ids)])[:-1])


def test_single_documents_equal_the_full_reader(spark, path, tmp_path):
    documents = [*texts(9, 60), "of the " * 400, "of the " * 700]
    rows = [*enumerate(documents), (None, "no id"), (5, "a namesake"), (5, "of the " * 300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    packed_ids.write_token_ids(frame, str(tmp_path / "ids"), path, shard_ids=400)
    everything = packed_ids.read_token_ids(spark, str(tmp_path / "ids")).collect()
    asked = [0, 5, 17, len(documents) - 1, len(documents) - 2, 99_999]
    for first, size in ((0, None), (0, 3), (7, 50), (1300, 10), (10**6, 5)):
        got = packed_ids.read_documents(spark, str(tmp_path / "ids"), asked, first, size).collect()
        end = None if size is None else 4 * (first + size)
        assert sorted((r.doc_id, bytes(r.ids)) for r in got) == sorted(
            (r.doc_id, bytes(r.ids)[4 * first:end]) for r in everything if r.doc_id in asked)


def test_grammar_restores_runs_and_empty_documents():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(0, 80, 20)
        ids = rng.integers(0, 3, lengths.sum()).astype(np.int32)
        back = list(packed_ids.read_shard(packed_ids.write_shard(list(range(20)), ids, lengths, 10), 10))
        assert [len(x) for _, x in back] == lengths.tolist()
        assert np.array_equal(np.concatenate([x for _, x in back]), ids)


def test_counts_after_edits_equal_a_full_encoding(path, monkeypatch):
    monkeypatch.setattr(token_trees, "LEAF", 4)
    known, rng = bpe.word_ids(path), random.Random(5)
    pieces = [None, "a", " ", "'", "s", "<|endof", "text|>", "\n", "x" * 300]
    for _ in range(60):
        documents = [t or "" for t in rng.sample(texts(6), 8)]
        edits = [
            [{"position": rng.randrange(len(t) + 3), "removed": rng.choice([0, 1, 5, 100]), "inserted": rng.choice(pieces)}
             for _ in range(rng.randrange(5))] for t in documents
        ]
        edited = [token_trees.Edited(t, x) for t, x in zip(documents, token_trees.build_trees(pa.array(documents), known))]
        token_trees.edit_all(edited, edits, known)
        for text, own, found in zip(documents, edits, edited):
            for e in own:
                at = min(e["position"], len(text))
                text = text[:at] + (e["inserted"] or "") + text[at + e["removed"]:]
            assert found.text == text
            assert found.tree.tokens[1] == len(bpe.encode_array(pa.array([text]), known)[0])
