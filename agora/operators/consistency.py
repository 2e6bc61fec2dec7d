"""Which forum rows a database that enforces all declared lengths and references would refuse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import code_points
from agora.operators.erasure import with_descendants
from agora.sources.schemas import FOREIGN_KEYS, FORUM_TABLES, MAX_LENGTHS
from agora.sources.storage import stored_table
from agora.sources.tables import Forum


def _too_long(forum: Forum, table: str) -> DataFrame:
    """``id`` of the rows with a text beyond its declared length."""
    long = [code_points(F.col(c)) > n for t, c, n in MAX_LENGTHS if t == table]
    return forum.table(table).where(reduce(lambda a, b: a | b, long, F.lit(False))).select("id")


def _pointing_nowhere(forum: Forum, table: str, column: str, targets: DataFrame) -> DataFrame:
    """``id`` of the rows whose reference is none of ``targets``; a missing reference is allowed.

    Distinct references are compared first, so one that most rows share is compared once.
    """
    rows = forum.table(table).select("id", F.col(column).alias("ref")).where("ref is not null")
    lost = rows.select("ref").distinct().join(targets.select(F.col("id").alias("ref")), "ref", "left_anti")
    return rows.join(lost, "ref", "left_semi").select("id")


def rejected_rows(forum: Forum) -> dict[str, DataFrame]:
    """For each forum table the ``id`` and ``reason`` of every row to leave out, each id once.

    What remains is the largest set of rows in which no text is too long and every
    reference finds a remaining row. The reason is ``too_long`` for a row with such a
    text of its own, else ``missing_reference``. Replies that only answer each other in a
    ring stay, since each finds the next.
    """
    rejected: dict[str, DataFrame] = {}
    # Tables come after those that they refer to; only replies refer to their own table.
    for table in FORUM_TABLES:
        long = _too_long(forum, table)
        first = long
        for _, column, target in (k for k in FOREIGN_KEYS if k[0] == table):
            left = forum.table(target).select("id")
            if target != table:
                left = left.join(rejected[target], "id", "left_anti")
            first = first.unionByName(_pointing_nowhere(forum, table, column, left))
        if table == "replies":
            first = with_descendants(forum.distinct(table).select("id", "parent_id"), first)
        own = long.select("id", F.lit(True).alias("long")).unionByName(first.select("id", F.lit(False).alias("long")))
        reason = F.when(F.max("long"), "too_long").otherwise("missing_reference")
        rejected[table] = stored_table(own.groupBy("id").agg(reason.alias("reason")), "rejected")
    return rejected


REJECTED_ROWS_SQL = """
WITH RECURSIVE bu AS (SELECT id, TRUE AS long FROM users WHERE length(fname) > 255 OR length(lname) > 255),
u AS (SELECT id FROM users WHERE id NOT IN (SELECT id FROM bu)),
bq AS (SELECT id, coalesce(length(title) > 255, FALSE) OR coalesce(length(body) > 1023, FALSE) AS long FROM questions
       WHERE long OR author_id NOT IN (SELECT id FROM u)),
q AS (SELECT id FROM questions WHERE id NOT IN (SELECT id FROM bq)),
br AS (SELECT id FROM replies
       WHERE length(body) > 1023 OR question_id NOT IN (SELECT id FROM q) OR user_id NOT IN (SELECT id FROM u)
          OR parent_id NOT IN (SELECT id FROM replies)
       UNION SELECT r.id FROM replies r JOIN br ON r.parent_id = br.id),
b AS (SELECT 'users' AS table_name, id AS row_id, long FROM bu
      UNION ALL SELECT 'questions', id, long FROM bq
      UNION ALL SELECT DISTINCT 'replies', id, coalesce(length(body) > 1023, FALSE) FROM replies WHERE id IN (SELECT id FROM br)
      UNION ALL SELECT DISTINCT 'question_followers', id, FALSE FROM question_followers
                WHERE question_id NOT IN (SELECT id FROM q) OR user_id NOT IN (SELECT id FROM u)
      UNION ALL SELECT DISTINCT 'question_likes', id, FALSE FROM question_likes
                WHERE question_id NOT IN (SELECT id FROM q) OR user_id NOT IN (SELECT id FROM u))
SELECT table_name, row_id, CASE WHEN long THEN 'too_long' ELSE 'missing_reference' END AS reason FROM b
"""
