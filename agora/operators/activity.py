"""Activity over time: daily and monthly counts, cohorts, response times.

Days and months are UTC calendar buckets of each row's own ``created_at``
(late rows count where their time says). Rows without a time are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import month_index, utc_day, utc_month
from agora.operators.metrics import question_like_totals
from agora.sources.tables import Forum

# log2 of the number of HLL sketch slots. At 14 the relative standard error
# of large counts is about 0.8%; small groups stay in the sketch's sparse
# list mode, which is near exact and takes memory in proportion to the group.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct values of ``col`` from a mergeable HLL sketch.

    Sketches are built map-side and merged after the shuffle, so only one
    sketch per group and task crosses the network, never the values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def daily_like_counts(forum: Forum) -> DataFrame:
    """Per UTC day: like ids, distinct likers and distinct questions."""
    likes = forum.distinct("question_likes", where=F.col("created_at").isNotNull())
    return likes.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("num_likes"),
        F.count_distinct("user_id").alias("num_likers"),
        F.count_distinct("question_id").alias("num_questions"),
    )


DAILY_LIKE_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day, COUNT(DISTINCT id) AS num_likes,
       COUNT(DISTINCT user_id) AS num_likers, COUNT(DISTINCT question_id) AS num_questions
FROM question_likes WHERE created_at IS NOT NULL GROUP BY 1
"""


def _activity(forum: Forum, dedupe: bool = True) -> DataFrame:
    """(kind, id, user, created_at) of every question, reply, like and follow."""
    timed = F.col("created_at").isNotNull()

    def rows(table: str, kind: str, user_col: str) -> DataFrame:
        df = forum.distinct(table, where=timed) if dedupe else forum.table(table).where(timed)
        return df.select(
            F.lit(kind).alias("kind"), "id", F.col(user_col).alias("user_id"), "created_at"
        )

    parts = [
        rows("questions", "question", "author_id"),
        rows("replies", "reply", "user_id"),
        rows("question_likes", "like", "user_id"),
        rows("question_followers", "follow", "user_id"),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("created_at").isNotNull())


def monthly_forum_activity(forum: Forum) -> DataFrame:
    """Per UTC month: new questions, replies, likes, follows and active users."""
    rows = _activity(forum).withColumn("month", utc_month("created_at"))
    return rows.groupBy("month").agg(
        F.count_if(F.col("kind") == "question").alias("new_questions"),
        F.count_if(F.col("kind") == "reply").alias("new_replies"),
        F.count_if(F.col("kind") == "like").alias("new_likes"),
        F.count_if(F.col("kind") == "follow").alias("new_follows"),
        F.count_distinct("user_id").alias("active_users"),
    )


MONTHLY_FORUM_ACTIVITY_SQL = """
WITH a AS (
  SELECT DISTINCT 'question' AS kind, id, author_id AS user_id, created_at FROM questions
  UNION ALL SELECT DISTINCT 'reply', id, user_id, created_at FROM replies
  UNION ALL SELECT DISTINCT 'like', id, user_id, created_at FROM question_likes
  UNION ALL SELECT DISTINCT 'follow', id, user_id, created_at FROM question_followers)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
  COUNT(*) FILTER (WHERE kind = 'question') AS new_questions,
  COUNT(*) FILTER (WHERE kind = 'reply') AS new_replies,
  COUNT(*) FILTER (WHERE kind = 'like') AS new_likes,
  COUNT(*) FILTER (WHERE kind = 'follow') AS new_follows,
  COUNT(DISTINCT user_id) AS active_users
FROM a WHERE created_at IS NOT NULL GROUP BY 1
"""


def monthly_user_retention(forum: Forum) -> DataFrame:
    """Cohort retention: users first active in a month, active again k months later.

    Activity is reduced to distinct (user, month) pairs first; a user's cohort
    is their earliest month. Both steps are grouped aggregates, so a very
    active user is a single partial row per task.
    """
    pairs = (
        _activity(forum, dedupe=False)
        .where(F.col("user_id").isNotNull())
        .select("user_id", utc_month("created_at").alias("month"))
        .distinct()
    )
    cohorts = pairs.groupBy("user_id").agg(F.min("month").alias("cohort"))
    joined = pairs.join(cohorts, "user_id")
    offset = (month_index(F.col("month")) - month_index(F.col("cohort"))).cast("int")
    return joined.groupBy("cohort", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_users")
    )


MONTHLY_USER_RETENTION_SQL = """
WITH a AS (
  SELECT author_id AS user_id, created_at FROM questions
  UNION ALL SELECT user_id, created_at FROM replies
  UNION ALL SELECT user_id, created_at FROM question_likes
  UNION ALL SELECT user_id, created_at FROM question_followers),
p AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month
      FROM a WHERE created_at IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort FROM p GROUP BY 1)
SELECT c.cohort,
       CAST(date_diff('month', c.cohort, p.month) AS INTEGER) AS month_offset,
       COUNT(*) AS active_users
FROM p JOIN c USING (user_id) GROUP BY 1, 2
"""


def question_first_reply(forum: Forum) -> DataFrame:
    """How long each timed question waited for its first reply, in whole seconds."""
    first = forum.replies.groupBy("question_id").agg(F.min("created_at").alias("first_reply_at"))
    q = forum.questions.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("question_id"), "created_at"
    )
    out = q.join(first, "question_id", "left")
    micros = F.unix_micros(F.col("first_reply_at")) - F.unix_micros(F.col("created_at"))
    return out.select(
        "question_id",
        "created_at",
        "first_reply_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("seconds_to_first_reply"),
    )


QUESTION_FIRST_REPLY_SQL = """
WITH f AS (SELECT question_id, MIN(created_at) AS first_reply_at FROM replies GROUP BY 1)
SELECT q.id AS question_id, q.created_at, f.first_reply_at,
       CAST(floor((epoch_us(f.first_reply_at) - epoch_us(q.created_at)) / 1000000.0) AS BIGINT)
         AS seconds_to_first_reply
FROM questions q LEFT JOIN f ON f.question_id = q.id
WHERE q.created_at IS NOT NULL
"""


def approx_daily_active_users(forum: Forum, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per UTC day across likes, follows and replies.

    HLL sketches merge map-side, so no per-user rows are shuffled and copies
    need no removal.
    """
    parts = [
        forum.table(t).select("user_id", "created_at")
        for t in ("question_likes", "question_followers", "replies")
    ]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("created_at").isNotNull())
    return rows.groupBy(utc_day("created_at").alias("day")).agg(
        approx_distinct("user_id", lg_k).alias("active_users")
    )


def approx_distinct_likers(forum: Forum, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct likers of every liked question id (existing or not).

    Repeated likes and copies fall into the same sketch slot, so they need no
    removal and the like table is read in a single pass.
    """
    return forum.likes.groupBy("question_id").agg(approx_distinct("user_id", lg_k).alias("num_likers"))


def _nearest_rank(values: DataFrame, col: str, percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles, maximum and mean of an integer column.

    The column is first reduced to (value, frequency) pairs, whose number is
    the count of distinct values, not of rows; the running sum over those few
    pairs runs in one task. For every percent p the result is the smallest
    value whose cumulative count c satisfies 100 * c >= p * N, in integer
    arithmetic so there is no rounding at the boundaries.
    """
    freq = values.groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("f"))
    running = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.select(
        "v", "f", F.sum("f").over(running).alias("c"), F.sum("f").over(Window.partitionBy()).alias("n")
    )
    return cum.agg(
        *[
            F.min(F.when(F.col("c") * 100 >= F.col("n") * p, F.col("v"))).cast("bigint").alias(f"p{p}")
            for p in percents
        ],
        F.max("v").cast("bigint").alias("max_likes"),
        (F.sum(F.col("v") * F.col("f")) / F.sum("f")).cast("double").alias("mean_likes"),
    )


def like_count_percentiles(forum: Forum) -> DataFrame:
    """Exact p50, p90, p99 (nearest rank), max and mean of likes per question.

    Every existing question takes part, those without likes as 0.
    """
    return _nearest_rank(question_like_totals(forum), "num_likes", [50, 90, 99])


LIKE_COUNT_PERCENTILES_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_likes GROUP BY 1),
pq AS (SELECT COALESCE(c.n, 0) AS v FROM questions q LEFT JOIN c ON c.question_id = q.id),
r AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS rn, COUNT(*) OVER () AS total FROM pq)
SELECT MIN(v) FILTER (WHERE rn * 100 >= total * 50) AS p50,
       MIN(v) FILTER (WHERE rn * 100 >= total * 90) AS p90,
       MIN(v) FILTER (WHERE rn * 100 >= total * 99) AS p99,
       MAX(v) AS max_likes, AVG(v) AS mean_likes
FROM r
"""


def approx_like_percentiles(forum: Forum, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of likes per question; exact maximum.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error
    is at most 1/accuracy of the row count.
    """
    per_q = question_like_totals(forum)
    return per_q.agg(
        F.percentile_approx("num_likes", [0.5, 0.9, 0.99], accuracy).alias("p"),
        F.max("num_likes").cast("bigint").alias("max_likes"),
    ).select(
        F.col("p")[0].cast("bigint").alias("p50"),
        F.col("p")[1].cast("bigint").alias("p90"),
        F.col("p")[2].cast("bigint").alias("p99"),
        "max_likes",
    )


def monthly_reply_times(forum: Forum, accuracy: int = 10_000) -> DataFrame:
    """Per UTC month of question creation: how fast questions got a first reply.

    Columns: month; questions (timed questions created that month); answered
    (those with at least one reply); p50_seconds and p90_seconds, percentiles
    of seconds to first reply over the answered ones. Percentiles come from
    mergeable quantile summaries (rank error at most 1/accuracy of the
    group), so a month with millions of questions is never sorted in one task.
    """
    waits = question_first_reply(forum).withColumn("month", utc_month("created_at"))
    return waits.groupBy("month").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("first_reply_at").alias("answered"),
        F.percentile_approx("seconds_to_first_reply", [0.5, 0.9], accuracy).alias("p"),
    ).select(
        "month",
        "questions",
        "answered",
        F.col("p")[0].cast("bigint").alias("p50_seconds"),
        F.col("p")[1].cast("bigint").alias("p90_seconds"),
    )


def like_bursts(forum: Forum, minutes: int = 10) -> DataFrame:
    """For every question, the most likes it drew within ``minutes``, when, and from how many users.

    A window starts with a like and ends before the time ``minutes`` later; of equally
    full ones the earliest counts. Time is cut into stretches as long as a window, each
    sorted by itself together with the one after it. So every window lies within one
    task's rows, and a question with most likes is spread over many tasks.
    """
    if minutes < 1:
        raise ValueError(f"minutes must be at least 1, got {minutes!r}")
    length = minutes * 60_000_000
    likes = forum.distinct("question_likes", F.col("created_at").isNotNull())
    at = F.unix_micros(F.col("created_at").cast("timestamp"))
    likes = likes.select("question_id", "user_id", at.alias("at")).withColumn("stretch", F.floor(F.col("at") / length))
    seen_in = F.explode(F.array("stretch", F.col("stretch") - 1))
    ahead = Window.partitionBy("question_id", "seen").orderBy("at").rangeBetween(0, length - 1)
    counted = likes.select("question_id", "at", "stretch", seen_in.alias("seen")).withColumn("n", F.count(F.lit(1)).over(ahead))
    fullest = F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("peak")
    peaks = counted.where("seen = stretch").groupBy("question_id").agg(fullest)
    peaks = peaks.select("question_id", F.col("peak.n").alias("peak_likes"), (-F.col("peak.before")).alias("start"))
    first = F.floor(F.col("start") / length)
    places = peaks.select("question_id", "peak_likes", "start", F.explode(F.array(first, first + 1)).alias("stretch"))
    inside = likes.join(places, ["question_id", "stretch"]).where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + length))
    return (
        inside.groupBy("question_id", "peak_likes", "start")
        .agg(F.count_distinct("user_id").alias("peak_users"))
        .select("question_id", "peak_likes", F.timestamp_micros("start").alias("peak_start"), "peak_users")
    )


LIKE_BURSTS_SQL = """
WITH l AS (SELECT DISTINCT id, question_id, user_id, created_at FROM question_likes WHERE created_at IS NOT NULL),
c AS (SELECT question_id, created_at AS peak_start,
             COUNT(*) OVER (PARTITION BY question_id ORDER BY created_at
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 599999999 MICROSECONDS FOLLOWING) AS peak_likes FROM l),
p AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY peak_likes DESC, peak_start) = 1)
SELECT p.question_id, p.peak_likes, p.peak_start, COUNT(DISTINCT l.user_id) AS peak_users
FROM p JOIN l ON l.question_id = p.question_id AND l.created_at >= p.peak_start
             AND l.created_at < p.peak_start + INTERVAL 10 MINUTES
GROUP BY ALL
"""
