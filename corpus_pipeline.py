"""From raw documents to packed training sequences, one written table per stage.

    run(spark, data_dir)

reads ``documents`` and ``labels`` below ``data_dir``.  Every stage gets what the one before it kept.
Rows without a doc_id pass the near-duplicate stage, since nothing could tell them apart.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import language, neighbours, packing, quality, substrings
from churnlake.llm.bpe import default_vocabulary
from churnlake.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model rates at 0.5 or more."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ("n_chars",))
    return docs.filter(quality.quality(docs, model, ("n_chars",)) >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus declares."""
    return docs.filter(language.language(docs, language.train(docs))["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    kept = (neighbours.similar_documents(docs).filter("doc_id = component_id or doc_id is null")
            .groupBy("doc_id").agg((F.count("*") > 1).alias("repeated")).checkpoint())
    single = docs.join(kept.filter("not repeated and doc_id is not null"), "doc_id", "left_semi")
    repeated = docs.join(kept.filter("repeated and doc_id is not null"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated).union(docs.filter("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier; emptied ones go."""
    left = substrings.without_repeats(docs).filter(r"text is null or text rlike '[^ \\t\\n\\x0B\\f\\r]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their place in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated-passage removal", without_repeated_passages),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, f"corpus-{uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
