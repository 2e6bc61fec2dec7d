"""How many different users questions reach, from stored sets of their followers.

Each question's followers are stored once, whatever the number of follows, so the
different users that any questions reach are counted without reading follows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import utc_month
from agora.sources.tables import Forum


def follower_sets(forum: Forum) -> DataFrame:
    """``question_id`` and ``user_id`` of every follower of every question, each pair once."""
    return forum.follows.where(F.col("user_id").isNotNull()).select("question_id", "user_id").distinct()


def question_reach_by_period(questions: DataFrame, sets: DataFrame) -> DataFrame:
    """Questions and their different followers for every span of months that begins and ends with a question.

    ``sets``: see :func:`follower_sets`. In a span, a user is counted at the first month with
    a question that they follow. That month is the first for all spans that begin after the
    user's month before it, so users are counted once by these two months, for all spans.
    """
    dated = questions.where(F.col("created_at").isNotNull()).select(F.col("id").alias("question_id"), utc_month("created_at").alias("month"))
    counts = dated.groupBy("month").agg(F.count(F.lit(1)).alias("questions"))
    # A forum has few calendar months, however large it is.
    months = F.array(*(F.lit(r["month"]) for r in counts.select("month").collect())).cast("array<date>")
    span = ["first_month", "last_month"]

    def in_spans(rows: DataFrame) -> DataFrame:
        """Repeat rows for each span with their ``month`` that begins after the month ``before``, if they have one."""
        begins = F.filter(months, lambda m: (m <= F.col("month")) & (F.col("before").isNull() | (m > F.col("before"))))
        begun = rows.withColumn("first_month", F.explode(begins))
        return begun.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))

    reached = sets.join(dated, "question_id").select("user_id", "month").distinct()
    before = F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    users = reached.withColumn("before", before).groupBy("before", "month").agg(F.count(F.lit(1)).alias("followers"))
    asked = in_spans(counts.withColumn("before", F.lit(None).cast("date"))).groupBy(*span).agg(F.sum("questions").alias("questions"))
    found = asked.join(in_spans(users).groupBy(*span).agg(F.sum("followers").alias("followers")), span, "left")
    return found.select(*span, "questions", F.coalesce("followers", F.lit(0).cast("long")).alias("followers"))


QUESTION_REACH_BY_PERIOD_SQL = """
WITH q AS (SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM questions WHERE created_at IS NOT NULL),
m AS (SELECT DISTINCT month FROM q),
s AS (SELECT a.month AS first_month, b.month AS last_month FROM m a JOIN m b ON a.month <= b.month),
f AS (SELECT DISTINCT q.month, f.user_id FROM q JOIN question_followers f ON f.question_id = q.id),
n AS (SELECT first_month, last_month, COUNT(DISTINCT user_id) AS followers
      FROM s JOIN f ON f.month BETWEEN first_month AND last_month GROUP BY 1, 2)
SELECT s.first_month, s.last_month, COUNT(*) AS questions, COALESCE(ANY_VALUE(n.followers), 0) AS followers
FROM s JOIN q ON q.month BETWEEN s.first_month AND s.last_month
LEFT JOIN n ON n.first_month = s.first_month AND n.last_month = s.last_month
GROUP BY 1, 2
"""
