"""A stored per-question like-count table kept current by merging increments.

Instead of recounting every like, each merge counts only like ids the table
has not counted yet and adds them to the stored counts. The table keeps, as
an append-only ledger, the like ids it has counted (one small file set per
merge, partitioned by nothing but written once), so merging the same
increment again adds nothing: the merge is idempotent and copies (a repeated
like id) count once even across increments.

Layout under the table folder:

- ``ledger/batch=<n>/attempt-*``: like ids first counted by merge ``n``;
- ``counts/batch=<n>/attempt-*``: the full counts table after merge ``n``.

A merge is complete when its counts version is finished; a merge stopped
part way is redone under the same number and reuses its finished ledger.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.sources.storage import attempt_folders, finished_attempt, folder_complete, write_attempt
from agora.streaming import tables as vt

MARK_WORDS = 1 << 19
COUNTS_SCHEMA = "question_id bigint, num_likes bigint"


def _ledger(spark: SparkSession, table: str, before: int) -> DataFrame | None:
    folders = []
    for folder in attempt_folders(spark, f"{table}/ledger/batch=*/attempt-*"):
        batch = int(folder.rsplit("/batch=", 1)[1].split("/", 1)[0])
        if batch < before and folder_complete(spark, folder):
            folders.append((batch, folder))
    per_batch: dict[int, str] = {}
    for batch, folder in sorted(folders):
        per_batch.setdefault(batch, folder)
    if not per_batch:
        return None
    frames = [spark.read.schema("id bigint").parquet(f) for f in per_batch.values()]
    return reduce(DataFrame.unionByName, frames)


def _possibly_in(seen: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``seen`` whose id may be among ``ids``: all that are, and few others.

    ``ids`` become a bitmap of ``MARK_WORDS`` 64-bit words, whose fixed size lets
    every task hold it, so the stored ids are scanned but not shuffled.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * MARK_WORDS))
    word, bit = F.floor(place / 64).alias("word"), F.expr("shiftleft(1L, int(pmod(xxhash64(id), 64)))")
    marks = ids.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return seen.select("id", word, bit.alias("bit")).join(F.broadcast(marks), "word").where(hit).select("id")


def merge_likes(spark: SparkSession, table: str, likes: DataFrame, batch: int) -> None:
    """Merge like rows into the stored counts as merge number ``batch``."""
    table = table.rstrip("/")
    counts_base = f"{table}/counts/batch={batch:012d}"
    if finished_attempt(spark, counts_base):
        return
    ledger_base = f"{table}/ledger/batch={batch:012d}"
    done = finished_attempt(spark, ledger_base)
    if done is None:
        fresh = likes.select("id", "question_id").dropDuplicates(["id"])
        seen = _ledger(spark, table, batch)
        if seen is not None:
            fresh = fresh.join(_possibly_in(seen, likes), "id", "left_anti")
        done = write_attempt(fresh, ledger_base)
    new_rows = spark.read.schema("id bigint, question_id bigint").parquet(done)
    delta = new_rows.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    vt.merge_increments(spark, f"{table}/counts", delta, ["question_id"], "num_likes", batch)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored counts after the newest complete merge."""
    return vt.read_latest(spark, f"{table.rstrip('/')}/counts", COUNTS_SCHEMA)


def split_at(likes: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Likes before ``cutoff`` (a UTC date or time) and all others (on or after it, or untimed)."""
    at = dt.datetime.fromisoformat(cutoff)
    at = at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at
    if isinstance(likes.schema["created_at"].dataType, T.TimestampNTZType):
        # Zone-less times are compared with a zone-less bound of the same wall clock.
        utc = at.astimezone(dt.timezone.utc)
        parts = [utc.year, utc.month, utc.day, utc.hour, utc.minute]
        bound = F.make_timestamp_ntz(*[F.lit(v) for v in parts], F.lit(utc.second + utc.microsecond / 1e6))
        before = F.col("created_at") < bound
    else:
        micros = int(at.timestamp()) * 1_000_000 + at.microsecond
        before = F.unix_micros(F.col("created_at")) < F.lit(micros)
    return likes.where(before), likes.where(~F.coalesce(before, F.lit(False)))
