"""The source mix of the corpus pipeline. All documents are made up."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_scarce_sources_are_repeated_towards_their_weight(spark):
    source = F.when(F.col("id") % 5 == 0, "src0").otherwise("src1")
    documents = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit("four words of text").alias("text"), F.lit("en").alias("lang"), source.alias("source"))
    mixed = corpus_pipeline.mix_sources(spark, documents, "")
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["src0"] - 360) <= 1 and abs(sizes["src1"] - 540) <= 1
