"""The corpus operators applied to the tables in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    decontamination,
    mixing,
    pseudonyms,
    quality_model,
    repeats,
    sharding,
    simhash,
    token_counts,
    warc,
)
from agora.llm.prefix import stored
from agora.sources.storage import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def balanced_shards(spark: SparkSession, path: str) -> DataFrame:
    """Eight shards of equal bytes with copies of a text together."""
    return sharding.shard_documents(_table(spark, path, "documents"), shards=8)


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words a weighted mix takes from each document."""
    plan = mixing.plan_mix(_table(spark, path, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in at most 3 bits."""
    return simhash.near_duplicates(_table(spark, path, "documents"), words=3, max_bits=3)


def repeats_removed(spark: SparkSession, path: str) -> DataFrame:
    """What is left of each document without repeated passages of 35 words."""
    kept = repeats.remove_repeats(_table(spark, path, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Documents that hold a copy, exact or edited, of a benchmark item."""
    found = decontamination.find_leaks(_table(spark, path, "documents"), _table(spark, path, "benchmark"))
    return found.drop("row_key")


def document_token_counts(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it is longer than 512 of them.

    ``tokenizer``: a ``tokenizers`` file that the driver can read; by default the
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    file = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_counts.token_counts(_table(spark, path, "documents"), file.read_text("utf-8"), limit=512)


def documents_with_pseudonyms(spark: SparkSession, path: str, key: bytes | None = None) -> DataFrame:
    """Whole documents with personal values replaced.

    ``key`` should be a secret. Without one a new key is drawn, so the pseudonyms
    are linked within this result only and nobody can turn them back.
    """
    return pseudonyms.pseudonymise_documents(_table(spark, path, "documents"), key or os.urandom(32))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """A quality score for each document, learnt from the labelled ones."""
    return quality_model.score_quality(_table(spark, path, "documents"), _table(spark, path, "labels"))


def page_archives(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Write all pages as WARC archives, read these back, and tell what each capture holds.

    ``folder``: a new folder for the archives; by default one in the session's scratch space.
    """
    folder = folder or fresh_folder(spark, "llm-archives")
    warc.write_archives(_table(spark, path, "pages"), folder)
    # The report needs the pages' checksums only, so their texts are not stored again.
    payload = F.when(F.col("type") == "metadata", F.col("payload"))
    records = stored(warc.read_records(spark, folder).withColumn("payload", payload), "records")
    return warc.page_report(warc.captures(records))
