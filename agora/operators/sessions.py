"""Sessions: runs of a user's activity without a long pause."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.tables import Forum

PAUSE_MICROS = 30 * 60_000_000
# Each table's rows by one user, and the column that names the user.
KINDS = {"questions": "author_id", "replies": "user_id", "question_likes": "user_id", "question_followers": "user_id"}
COUNTS = {"questions": "questions", "replies": "replies", "likes": "question_likes", "follows": "question_followers"}
SESSION_COLUMNS = ["user_id", "session_start", "session_end", *COUNTS]


def activities(read: Callable[[str], DataFrame]) -> DataFrame:
    """``kind`` (the table), ``id``, ``user_id`` and ``created_at`` of every row with a time."""
    tables = (
        read(name).select(F.lit(name).alias("kind"), "id", F.col(user).alias("user_id"), "created_at") for name, user in KINDS.items()
    )
    return reduce(DataFrame.unionByName, tables).where(F.col("created_at").isNotNull())


def short_sessions(rows: DataFrame) -> DataFrame:
    """Activities counted by half hours, whose rows are always in one session.

    So even a user with most activities has few rows when sessions are joined.
    """
    half_hour = F.floor(F.unix_micros(F.col("created_at").cast("timestamp")) / PAUSE_MICROS)
    counts = (F.count_if(F.col("kind") == kind).alias(name) for name, kind in COUNTS.items())
    times = F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end")
    return rows.groupBy("user_id", half_hour.alias("half_hour")).agg(*times, *counts).drop("half_hour")


def join_sessions(sessions: DataFrame) -> DataFrame:
    """Join each user's sessions that are at most 30 minutes apart."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros(F.col("session_start").cast("timestamp")) - F.unix_micros(before.cast("timestamp"))
    opens = (before.isNull() | (pause > PAUSE_MICROS)).cast("int")
    numbered = sessions.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_start))
    times = F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")
    joined = numbered.groupBy("user_id", "session").agg(*times, *(F.sum(c).alias(c) for c in COUNTS))
    return joined.select(*SESSION_COLUMNS)


def user_sessions(forum: Forum) -> DataFrame:
    """One row per session: its user, first and last time, and its questions, replies, likes and follows."""
    return join_sessions(short_sessions(activities(forum.distinct)))


USER_SESSIONS_SQL = """
WITH a AS (SELECT 1 AS kind, id, author_id AS user_id, created_at FROM questions
           UNION SELECT 2, id, user_id, created_at FROM replies
           UNION SELECT 3, id, user_id, created_at FROM question_likes
           UNION SELECT 4, id, user_id, created_at FROM question_followers),
o AS (SELECT *, created_at - LAG(created_at) OVER w <= INTERVAL 30 MINUTES AS goes_on
      FROM a WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY created_at, kind, id)),
s AS (SELECT *, COUNT(*) FILTER (WHERE goes_on IS DISTINCT FROM TRUE)
                OVER (PARTITION BY user_id ORDER BY created_at, kind, id) AS session FROM o)
SELECT user_id, MIN(created_at) AS session_start, MAX(created_at) AS session_end,
       COUNT(*) FILTER (WHERE kind = 1) AS questions, COUNT(*) FILTER (WHERE kind = 2) AS replies,
       COUNT(*) FILTER (WHERE kind = 3) AS likes, COUNT(*) FILTER (WHERE kind = 4) AS follows
FROM s GROUP BY user_id, session
"""
