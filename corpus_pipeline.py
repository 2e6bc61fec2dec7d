"""Prepare a corpus for training: from raw documents to shards.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the other tables, and
returns a DataFrame that is written as Parquet and read back for the next stage. All
but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.llm import decontamination, mixing, quality_model, sharding, simhash
from agora.llm.prefix import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its share; some are repeated."""
    return mixing.mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put each document, with its columns, in a place in one of eight shards of equal bytes."""
    return sharding.shard_documents(docs, shards=8, carry=docs.columns)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", first_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
