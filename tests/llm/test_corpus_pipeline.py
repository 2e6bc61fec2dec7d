"""The whole chain on odd rows: documents come out unchanged, in shards of nearly equal size."""

from pyspark.sql import functions as F

import corpus_pipeline
from agora.llm import sharding


def test_documents_reach_shards_unchanged(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, odd_dir)
    got = result.select(docs.columns).collect()
    given = {tuple(r) for r in docs.collect()}
    assert got and {tuple(r) for r in got} <= given
    # Near duplicates are gone: a text that the mix repeats comes from one document.
    owners = result.groupBy("text").agg(F.count_distinct("doc_id").alias("n"))
    assert owners.where("n > 1").count() == 0
    sizes = [r["bytes"] for r in result.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    longest = result.agg(F.max("size")).first()[0]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * longest


def test_carried_columns_never_clash(spark):
    docs = spark.createDataFrame([(1, "a", 7, "x"), (2, None, 8, "y")], "doc_id long, text string, Size int, lang string")
    got = sharding.shard_documents(docs, 2, carry=docs.columns)
    assert got.columns == [*sharding.SHARD_COLUMNS, "text", "lang"]
    assert sorted(map(tuple, got.select("doc_id", "size", "lang").collect())) == [(1, 2, "x"), (2, 1, "y")]
