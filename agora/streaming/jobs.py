"""Structured Streaming jobs over forum rows arriving as Parquet files.

Every job reads a table's files as a stream with the declared schema, keeps
its progress and state in a checkpoint folder, and writes to a sink whose
commits are tied to the stream's batch ids, so a job stopped at any point
and started again with the same ``work`` folder resumes where it stopped,
losing no row and counting none twice. Jobs run with the ``availableNow``
trigger (process what has arrived, then stop); the same plans run
continuously with a processing-time trigger.

Copies of a row (a repeated id) can arrive much later than the original, so
exact de-duplication keeps every seen id in the streaming state store; the
state is partitioned by id across the shuffle partitions and spreads evenly.

Running counts are kept by a streaming aggregation in ``update`` mode: each
micro-batch emits only the keys whose counts changed, and ``foreachBatch``
adds them to a table stored by parts (:mod:`agora.streaming.parts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.columns import ranked_top_n, utc_day
from agora.sources.schemas import SCHEMAS
from agora.sources.storage import fresh_folder
from agora.streaming import tables as vt
from agora.streaming.parts import BATCH, Parts, newest_of_key


MAX_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """The files of one table under ``folder`` as a stream, with its declared schema.

    ``file_glob`` restricts the paths read when several tables share one
    folder; by default every file, or folder of part files, whose name starts
    with the table name (``question_likes.parquet``,
    ``question_likes-0001.parquet``, ...). A backlog is read in micro-batches of at most ``max_files_per_trigger``
    files, so a restart after a long stop does not build one huge batch.
    """
    file_glob = file_glob or f"{name}*.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{file_glob}")
    )


def _work(spark: SparkSession, work: str | None, kind: str) -> str:
    return work.rstrip("/") if work else fresh_folder(spark, kind)


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def ingest_stream(stream: DataFrame, work: str) -> DataFrame:
    """Append every row whose id was not delivered before to a Parquet sink.

    The file sink records each committed batch in its own log, so a batch
    replayed after a restart is never appended twice; readers of the sink
    folder see only committed files.
    """
    spark = stream.sparkSession
    sink = f"{work}/sink"
    q = (
        stream.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(q)
    return spark.read.schema(stream.schema).parquet(sink)


def _ingest(spark: SparkSession, path: str, name: str, work: str | None) -> DataFrame:
    stream = stream_table(spark, path, name)
    return ingest_stream(stream, _work(spark, work, f"stream_ingest_{name}"))


def stream_ingest_question_likes(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    return _ingest(spark, path, "question_likes", work)


def stream_ingest_question_followers(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    return _ingest(spark, path, "question_followers", work)


def stream_ingest_replies(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    return _ingest(spark, path, "replies", work)


def running_counts(counts: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Maintain a table of running counts from a streaming aggregation.

    ``counts`` is a streaming aggregate keyed by ``keys``; in update mode each
    batch carries the new totals of the keys it touched. Only these are
    written, and readers take the last total of each key.
    """
    spark = counts.sparkSession
    parts, last_total = Parts(spark, f"{work}/table"), newest_of_key(*keys)

    def add(batch: DataFrame, batch_id: int) -> None:
        if parts.newest() < batch_id:
            parts.commit(batch_id, {"counts": batch}, {"counts": last_total})

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    return last_total(parts.rows("counts", schema, parts.newest())).drop(BATCH)


def stream_question_like_counts(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Running like count per question_id, copies counted once."""
    likes = stream_table(spark, path, "question_likes").dropDuplicates(["id"])
    counts = likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    return running_counts(counts, ["question_id"], _work(spark, work, "stream_like_counts"))


def stream_question_follow_counts(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Running follow count per question_id, copies counted once."""
    follows = stream_table(spark, path, "question_followers").dropDuplicates(["id"])
    counts = follows.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_follows"))
    return running_counts(counts, ["question_id"], _work(spark, work, "stream_follow_counts"))


def stream_question_reply_counts(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Running reply and root-reply counts per question_id."""
    replies = stream_table(spark, path, "replies").dropDuplicates(["id"])
    counts = replies.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count_if(F.col("parent_id").isNull()).alias("num_root_replies"),
    )
    return running_counts(counts, ["question_id"], _work(spark, work, "stream_reply_counts"))


def stream_daily_like_counts(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Likes per question and UTC day of the like's own time.

    No watermark: a late row, however late, updates its own day's count, so
    the per-(question, day) state is kept for the life of the stream.
    """
    likes = (
        stream_table(spark, path, "question_likes")
        .where(F.col("created_at").isNotNull())
        .dropDuplicates(["id"])
    )
    counts = likes.groupBy("question_id", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("num_likes")
    )
    return running_counts(counts, ["question_id", "day"], _work(spark, work, "stream_daily_likes"))


def stream_most_liked_questions(
    spark: SparkSession, path: str, work: str | None = None, n: int = 10
) -> DataFrame:
    """The ``n`` most-liked question ids over everything read so far.

    Counts only grow, so a question outside the current top ``n`` whose
    count did not change cannot enter it: each batch ranks the previous top
    ``n`` together with the keys the batch touched, never the whole table.
    """
    work = _work(spark, work, "stream_most_liked")
    likes = stream_table(spark, path, "question_likes").dropDuplicates(["id"])
    counts = likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    table = f"{work}/ranking"
    order = [F.col("num_likes").desc(), F.col("question_id").asc()]

    def merge(batch: DataFrame, batch_id: int) -> None:
        def build(previous: DataFrame | None) -> DataFrame:
            rows = batch.select("question_id", "num_likes")
            if previous is not None:
                kept = previous.select("question_id", "num_likes").join(rows, "question_id", "left_anti")
                rows = rows.unionByName(kept)
            return ranked_top_n(rows, n, order)

        vt.replace_batch(spark, table, build, batch_id)

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    schema = "rank int, question_id bigint, num_likes bigint"
    return vt.read_latest(spark, table, schema).orderBy("rank")


def stream_hourly_likes_watermarked(
    spark: SparkSession, path: str, work: str | None = None, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly like counts per question with bounded lateness.

    The watermark trails the largest like time seen by ``lateness``; an hour
    is written once the watermark passes its end, and rows arriving later
    than that are dropped. Copies within the watermark are dropped too.
    Output: question_id, hour_start, num_likes (append-only file sink).
    """
    work = _work(spark, work, "stream_hourly_likes")
    likes = (
        stream_table(spark, path, "question_likes")
        .where(F.col("created_at").isNotNull())
        .withWatermark("created_at", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )
    hourly = likes.groupBy(F.window("created_at", "1 hour").alias("w"), "question_id").agg(
        F.count(F.lit(1)).alias("num_likes")
    )
    out = hourly.select("question_id", F.col("w.start").alias("hour_start"), "num_likes")
    sink = f"{work}/sink"
    q = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(q)
    return spark.read.schema("question_id bigint, hour_start timestamp, num_likes bigint").parquet(sink)


# Final results of the streams over a whole table, as reference SQL.
STREAM_INGEST_QUESTION_LIKES_SQL = "SELECT DISTINCT * FROM question_likes"
STREAM_INGEST_QUESTION_FOLLOWERS_SQL = "SELECT DISTINCT * FROM question_followers"
STREAM_INGEST_REPLIES_SQL = "SELECT DISTINCT * FROM replies"
STREAM_QUESTION_LIKE_COUNTS_SQL = """
SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1
"""
STREAM_QUESTION_FOLLOW_COUNTS_SQL = """
SELECT question_id, COUNT(DISTINCT id) AS num_follows FROM question_followers GROUP BY 1
"""
STREAM_QUESTION_REPLY_COUNTS_SQL = """
SELECT question_id, COUNT(DISTINCT id) AS num_replies,
       COUNT(DISTINCT CASE WHEN parent_id IS NULL THEN id END) AS num_root_replies
FROM replies GROUP BY 1
"""
STREAM_DAILY_LIKE_COUNTS_SQL = """
SELECT question_id, CAST(created_at AS DATE) AS day, COUNT(DISTINCT id) AS num_likes
FROM question_likes WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
STREAM_MOST_LIKED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_likes DESC, question_id) AS INTEGER) AS rank,
       question_id, num_likes
FROM c ORDER BY num_likes DESC, question_id LIMIT 10
"""
