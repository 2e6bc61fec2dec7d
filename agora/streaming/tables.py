"""A keyed Parquet table versioned by stream batch id.

Each micro-batch writes the table's next full version to
``<table>/batch=<id>/attempt-<uuid>``. A version counts once its Spark write
has finished (its success marker). A batch replayed after a restart finds its
finished version and does nothing, which makes the merge idempotent; an
attempt cut short is skipped by readers and never overwritten. Readers take
the newest finished version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.storage import attempt_folders, finished_attempt, folder_complete, write_attempt


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id:012d}"


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest finished version (below batch ``before`` if given)."""
    by_batch: dict[int, list[str]] = {}
    for folder in attempt_folders(spark, f"{table.rstrip('/')}/batch=*/attempt-*"):
        batch = int(folder.rsplit("/batch=", 1)[1].split("/", 1)[0])
        if before is None or batch < before:
            by_batch.setdefault(batch, []).append(folder)
    for batch in sorted(by_batch, reverse=True):
        for folder in sorted(by_batch[batch]):
            if folder_complete(spark, folder):
                return folder
    return None


def read_latest(spark: SparkSession, table: str, schema) -> DataFrame:
    folder = latest_version(spark, table)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def replace_batch(
    spark: SparkSession, table: str, build: Callable[[DataFrame | None], DataFrame], batch_id: int
) -> None:
    """Write version ``batch_id`` as ``build(previous version)``, once."""
    base = _batch_folder(table, batch_id)
    if finished_attempt(spark, base):
        return
    prev_folder = latest_version(spark, table, before=batch_id)
    previous = spark.read.parquet(prev_folder) if prev_folder else None
    write_attempt(build(previous), base)


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``batch``'s keys and insert its new keys."""

    def build(previous: DataFrame | None) -> DataFrame:
        if previous is None:
            return batch
        kept = previous.join(batch.select(*keys), keys, "left_anti")
        return kept.unionByName(batch)

    replace_batch(spark, table, build, batch_id)


def merge_increments(
    spark: SparkSession, table: str, increments: DataFrame, keys: list[str], value: str, batch_id: int
) -> None:
    """Add ``increments`` (keys, value) to the stored values; new keys are inserted."""

    def build(previous: DataFrame | None) -> DataFrame:
        if previous is None:
            return increments
        joined = previous.join(increments.withColumnRenamed(value, "__inc"), keys, "full_outer")
        return joined.select(
            *keys, (F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col("__inc"), F.lit(0))).alias(value)
        )

    replace_batch(spark, table, build, batch_id)
