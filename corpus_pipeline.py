"""Preparing a training corpus: from raw documents to token ids.

``STAGES`` lists the steps. Each takes the session, the documents and the folder of
the tables, and returns a DataFrame; all but the last keep the columns of the
documents. ``run`` applies them to a folder, writing each result before the next
step reads it, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, line_dedup, mixing, quality, queries, simhash
from ledgerflow.llm.columns import free_prefix
from ledgerflow.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    queries.bound_batches(spark)
    verdict = quality.verdict(F.col("text"), F.col("lang"), quality.train(docs))
    name = free_prefix(docs.columns) + "verdict"
    return docs.withColumn(name, verdict).where(F.col(name)["kept"]).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that match an earlier line of any document."""
    queries.bound_batches(spark)
    return line_dedup.drop_repeated_lines(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    queries.bound_batches(spark)
    return simhash.keep_one_of_each(spark, docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take nine tenths as many words as there are, in the shares of the training
    mix; documents of scarce sources may stand there twice."""
    levels, words = queries.mixing_levels(), queries.word_count()
    mixed = mixing.mix(spark, docs, levels, words, queries.MIX, share=0.9, epochs=2, seed=17)
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text as ``ids``."""
    queries.bound_batches(spark)
    return docs.withColumn("ids", bpe.encode(F.col("text"), queries.vocabulary_path()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
