"""The operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder and reads whole tables. The
vocabulary file comes from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe, fill_in_middle, line_dedup, lm_scoring, mixing, packed_ids, quality, resampling, simhash,
)
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import table_path


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bound_batches(spark: SparkSession) -> None:
    """Send long texts to Python workers in batches of 8 MB, so that their
    memory stays small whatever the length of the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, perplexity and verdict of every document."""
    documents = read(spark, folder, "documents")
    models = quality.train(documents)
    judged = documents.select("doc_id", quality.verdict(F.col("text"), F.col("lang"), models).alias("found"))
    return judged.select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.n_repeat_words", "found.base_failed", "found.kept", "found.perplexity",
        "found.word_perplexity",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids again, as digests."""
    ids = bpe.encode(F.col("text"), vocabulary_path())
    encoded = read(spark, folder, "documents").select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary_path()), 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, each closed with id 0, to a new
    folder of grammar-compressed files, and check-sum what is read back."""
    path = new_work_dir(spark, "token-ids")
    packed_ids.write_token_ids(read(spark, folder, "documents"), path, vocabulary_path())
    return packed_ids.read_token_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that match an earlier line."""
    return line_dedup.drop_repeated_lines(spark, read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates
    within three bits."""
    documents = read(spark, folder, "documents")
    prints = documents.select("doc_id", simhash.simhash(F.col("text"), shingle=3).alias("print"))
    return simhash.near_duplicates(spark, prints, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


# Shares of the training mix; sources that aren't listed share evenly.
MIX = {
    ("crawl",): 0.4, ("curated",): 0.6,
    **{(domain, language): weight for domain in ("crawl", "curated")
       for language, weight in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))},
}


def mixing_levels() -> list:
    """Domain, language and source; the open crawl is source ``src0``."""
    return [F.when(F.col("source") == "src0", "crawl").otherwise("curated"), F.col("lang"), F.col("source")]


def word_count(text: str = "text"):
    return F.regexp_count(text, F.lit("[^ \t-\r]+"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """As many words as all documents have, mixed by domain, language and source,
    with up to two passes over a source."""
    documents = read(spark, folder, "documents")
    mixed = mixing.mix(spark, documents, mixing_levels(), word_count(), MIX, share=1.0, epochs=2, seed=17)
    return mixed.select("doc_id", "lang", "source", "n_chars", "pass_number")


def filled_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in the middle, as digests of the result
    and of the text put together again."""
    arranged = read(spark, folder, "documents").select(
        "doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("x")
    )
    return arranged.select(
        "doc_id", "x.n", "x.form", "x.prefix_chars", "x.middle_chars", F.sha2("x.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("x.output"), F.col("x.form")), 256).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like the benchmark's."""
    return resampling.resample(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    model = lm_scoring.train(spark, documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), lm_scoring.score(F.col("text"), model).alias("x"))
    return scored.select(
        "doc_id", "held_out", "x.n_tokens", "x.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "x.base_score", "x.score",
    )
