"""Tables about users that several streams keep current: their reply feeds and their sessions.

The streams of one job are read as one, so that each micro-batch holds new rows of any of
its tables. A batch recomputes what these rows change, for the users concerned, and adds
it to tables stored by parts (:mod:`agora.streaming.parts`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.ranking import top_k_per_group
from agora.operators.serving import FEED_SIZE, USER_REPLY_FEED_SQL, user_reply_feed
from agora.operators.sessions import SESSION_COLUMNS, USER_SESSIONS_SQL, activities, join_sessions, short_sessions
from agora.sources.storage import fresh_folder, stored_table
from agora.sources.tables import Forum
from agora.streaming.jobs import MAX_FILES_PER_TRIGGER, stream_table
from agora.streaming.parts import BATCH, Parts, every_row, newest_of_key

STREAM_USER_REPLY_FEED_SQL = USER_REPLY_FEED_SQL
STREAM_USER_SESSIONS_SQL = USER_SESSIONS_SQL


def _run(rows: DataFrame, work: str, parts: Parts, update: Callable[[DataFrame, int], None]) -> int:
    """Pass every batch that was not committed before to ``update``; returns the last batch."""

    def once(batch: DataFrame, batch_id: int) -> None:
        if parts.newest() < batch_id:
            update(batch, batch_id)

    query = (
        rows.writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(once)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return parts.newest()


FEED = "user_id long, reply_id long, question_id long, created_at timestamp, position int"
EVENTS = "id long, question_id long, user_id long, created_at timestamp"


def stream_user_reply_feed(
    spark: SparkSession, path: str, work: str | None = None, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Every user's newest replies by others on followed questions, kept current from two streams.

    A feed changes in two ways: new replies reach the followers known so far, and new
    follows bring in replies read before. Both are found by the batch job for feeds, over
    the new rows and what is stored about their questions. The best of these and of the
    stored feed are the new feed, because rows are only ever added.
    """
    work = (work or fresh_folder(spark, "stream_user_reply_feed")).rstrip("/")
    parts = Parts(spark, work)
    columns = ["id", "question_id", "user_id", "created_at"]
    tables = (stream_table(spark, path, name, None, max_files_per_trigger).select(F.lit(name).alias("name"), *columns) for name in ("replies", "question_followers"))
    rows = reduce(DataFrame.unionByName, tables)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = stored_table(batch.dropDuplicates(["name", "id"]), "feed-rows")
        new = {name: batch.where(F.col("name") == name).drop("name") for name in ("replies", "question_followers")}
        known = {name: parts.rows(name, EVENTS, batch_id - 1).drop(BATCH) for name in new}
        follows = known["question_followers"].join(new["replies"], "question_id", "left_semi").select(*columns)
        replies = known["replies"].join(new["question_followers"], "question_id", "left_semi").select(*columns)
        reached = user_reply_feed(Forum.of(spark, question_followers=follows, replies=new["replies"]))
        brought = user_reply_feed(Forum.of(spark, question_followers=new["question_followers"], replies=replies.unionByName(new["replies"])))
        found = stored_table(reached.unionByName(brought), "feed-changes")
        before = newest_of_key("user_id")(parts.rows("feed", FEED, batch_id - 1).join(found, "user_id", "left_semi"))
        every = before.drop(BATCH).unionByName(found).drop("position").dropDuplicates(["user_id", "reply_id"])
        newest_first = [F.col("created_at").desc(), F.col("reply_id").desc()]
        feed = top_k_per_group(every, ["user_id"], newest_first, FEED_SIZE, "position", ["question_id"])
        feed = feed.select("user_id", "reply_id", "question_id", "created_at", F.col("position").cast("int").alias("position"))
        parts.commit(batch_id, new | {"feed": feed}, {"replies": every_row, "question_followers": every_row, "feed": newest_of_key("user_id")})

    last = _run(rows, work, parts, update)
    return newest_of_key("user_id")(parts.rows("feed", FEED, last)).drop(BATCH)


# Sessions that one task joins, however large a batch or the stored table is.
SESSIONS_PER_TASK = 1_000_000
SESSIONS = "user_id long, session_start timestamp, session_end timestamp, questions long, replies long, likes long, follows long"


def by_user(sessions: DataFrame, most: int) -> DataFrame:
    """Deal out at most ``most`` sessions by user, to as many partitions as they need."""
    return sessions.repartition(most // SESSIONS_PER_TASK + 1, "user_id")


def stream_user_sessions(
    spark: SparkSession, path: str, work: str | None = None, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Each user's sessions, kept current while their activity arrives as four streams.

    Ids that came before are left out by the streams' state. A batch joins its activities
    with the stored sessions of the same users; a late one may close the gap between two.
    """
    work = (work or fresh_folder(spark, "stream_user_sessions")).rstrip("/")
    parts = Parts(spark, work)
    rows = activities(lambda name: stream_table(spark, path, name, None, max_files_per_trigger)).dropDuplicates(["kind", "id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        short = stored_table(short_sessions(batch), "sessions-short")
        new = stored_table(join_sessions(by_user(short, short.count())), "sessions-new")
        stored = parts.rows("sessions", SESSIONS, batch_id - 1)
        most = stored.count() + new.count()
        before = newest_of_key("user_id")(by_user(stored.join(new, "user_id", "left_semi"), most)).select(*SESSION_COLUMNS)
        joined = join_sessions(by_user(before.unionByName(new), most))
        parts.commit(batch_id, {"sessions": joined}, {"sessions": newest_of_key("user_id")})

    last = _run(rows, work, parts, update)
    return newest_of_key("user_id")(parts.rows("sessions", SESSIONS, last)).drop(BATCH)
