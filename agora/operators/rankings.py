"""Top-n rankings.

Plan shape for every ranking: count per key (map-side partial aggregation),
keep only keys of existing rows with a semi join that reads just the id
column, take the top ``n`` (TakeOrderedAndProject: every task keeps its own
best ``n``), and only then join those ``n`` rows with the detail table. The
whole ranking is one lazy plan, the same for every ``n``. Ties go to the
smaller id and ``rank`` runs from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import ranked_top_n
from agora.sources.tables import Forum


def _top_existing(
    counts: DataFrame, key: str, count_col: str, existing: DataFrame, n: int
) -> DataFrame:
    ids = existing.select(F.col("id").alias("__id"))
    kept = counts.join(ids, counts[key] == ids["__id"], "left_semi")
    return ranked_top_n(kept, n, [F.col(count_col).desc(), F.col(key).asc()])


def _with_details(top: DataFrame, key: str, details: DataFrame, cols: list[str]) -> DataFrame:
    """Attach display columns of the ranked rows."""
    d = details.select(F.col("id").alias(key), *cols)
    rest = [c for c in top.columns if c not in ("rank", key)]
    return d.join(top, key).select("rank", key, *cols, *rest)


def most_liked_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing questions with the most like ids, with their counts."""
    counts = forum.distinct("question_likes").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_likes")
    )
    top = _top_existing(counts, "question_id", "num_likes", forum.questions, n)
    out = _with_details(top, "question_id", forum.questions, ["title", "body", "author_id"])
    return out.orderBy("rank")


MOST_LIKED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.num_likes DESC, q.id) AS INTEGER) AS rank,
       q.id AS question_id, q.title, q.body, q.author_id, c.num_likes
FROM c JOIN questions q ON q.id = c.question_id
ORDER BY c.num_likes DESC, q.id LIMIT 10
"""


def most_followed_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing questions with the most follow ids, with their counts."""
    counts = forum.distinct("question_followers").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_follows")
    )
    top = _top_existing(counts, "question_id", "num_follows", forum.questions, n)
    out = _with_details(top, "question_id", forum.questions, ["title", "body", "author_id"])
    return out.orderBy("rank")


MOST_FOLLOWED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS num_follows FROM question_followers GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.num_follows DESC, q.id) AS INTEGER) AS rank,
       q.id AS question_id, q.title, q.body, q.author_id, c.num_follows
FROM c JOIN questions q ON q.id = c.question_id
ORDER BY c.num_follows DESC, q.id LIMIT 10
"""


def most_replied_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing questions with the most replies at any depth."""
    counts = forum.distinct("replies").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies")
    )
    top = _top_existing(counts, "question_id", "num_replies", forum.questions, n)
    return _with_details(top, "question_id", forum.questions, ["title"]).orderBy("rank")


MOST_REPLIED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS num_replies FROM replies GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.num_replies DESC, q.id) AS INTEGER) AS rank,
       q.id AS question_id, q.title, c.num_replies
FROM c JOIN questions q ON q.id = c.question_id
ORDER BY c.num_replies DESC, q.id LIMIT 10
"""


def most_active_repliers(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing users who wrote the most replies."""
    counts = forum.distinct("replies").groupBy("user_id").agg(F.count(F.lit(1)).alias("num_replies"))
    top = _top_existing(counts, "user_id", "num_replies", forum.users, n)
    return _with_details(top, "user_id", forum.users, ["fname", "lname"]).orderBy("rank")


MOST_ACTIVE_REPLIERS_SQL = """
WITH c AS (SELECT user_id, COUNT(DISTINCT id) AS num_replies FROM replies GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.num_replies DESC, u.id) AS INTEGER) AS rank,
       u.id AS user_id, u.fname, u.lname, c.num_replies
FROM c JOIN users u ON u.id = c.user_id
ORDER BY c.num_replies DESC, u.id LIMIT 10
"""


def top_authors_by_likes(forum: Forum, n: int = 10) -> DataFrame:
    """The ``n`` existing users whose existing questions drew the most like ids."""
    counts = forum.distinct("question_likes").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    q = forum.questions.select(F.col("id").alias("question_id"), "author_id")
    per_author = (
        counts.join(q, "question_id")
        .groupBy(F.col("author_id").alias("user_id"))
        .agg(F.sum("n").cast("bigint").alias("likes_received"))
    )
    top = _top_existing(per_author, "user_id", "likes_received", forum.users, n)
    return _with_details(top, "user_id", forum.users, ["fname", "lname"]).orderBy("rank")


TOP_AUTHORS_BY_LIKES_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_likes GROUP BY 1),
a AS (SELECT q.author_id AS user_id, SUM(c.n) AS likes_received
      FROM c JOIN questions q ON q.id = c.question_id GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY a.likes_received DESC, u.id) AS INTEGER) AS rank,
       u.id AS user_id, u.fname, u.lname, CAST(a.likes_received AS BIGINT) AS likes_received
FROM a JOIN users u ON u.id = a.user_id
ORDER BY a.likes_received DESC, u.id LIMIT 10
"""


def trending_questions(forum: Forum, n: int = 10, hours: int = 168) -> DataFrame:
    """The ``n`` existing questions with the most likes in the data's last week.

    The window is the ``hours`` ending at, and including, the latest like
    time. That instant is one scalar, read with a single aggregate.
    """
    # Microseconds since the epoch: no time zone is involved on either side.
    latest = forum.likes.agg(F.max(F.unix_micros("created_at"))).first()[0]
    if latest is None:
        recent = forum.distinct("question_likes").limit(0)
    else:
        # Constant bounds on the column itself fold to literals, and the
        # filter runs before copies are removed, so it reaches the Parquet
        # scan and skips row groups outside the window.
        start = F.timestamp_micros(F.lit(int(latest) - int(hours) * 3_600_000_000))
        end = F.timestamp_micros(F.lit(int(latest)))
        window = (F.col("created_at") >= start) & (F.col("created_at") <= end)
        recent = forum.distinct("question_likes", where=window)
    counts = recent.groupBy("question_id").agg(F.count(F.lit(1)).alias("recent_likes"))
    top = _top_existing(counts, "question_id", "recent_likes", forum.questions, n)
    return _with_details(top, "question_id", forum.questions, ["title"]).orderBy("rank")


TRENDING_QUESTIONS_SQL = """
WITH m AS (SELECT MAX(created_at) AS t FROM question_likes),
c AS (SELECT question_id, COUNT(DISTINCT id) AS recent_likes FROM question_likes, m
      WHERE created_at >= m.t - INTERVAL 168 HOUR AND created_at <= m.t GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.recent_likes DESC, q.id) AS INTEGER) AS rank,
       q.id AS question_id, q.title, c.recent_likes
FROM c JOIN questions q ON q.id = c.question_id
ORDER BY c.recent_likes DESC, q.id LIMIT 10
"""


def approx_most_liked_questions(forum: Forum, n: int = 10) -> DataFrame:
    """Top-``n`` question ids by like count for very large like tables.

    One pass keeps an HLL sketch of the like ids of each question, merged from
    small partial sketches, so copies of a like count once and no like is
    shuffled. Counts up to some tens of thousands come out nearly exact; larger
    ones have a standard error of about 0.2%. Ids need not be existing questions.
    """
    if n is None or int(n) < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    counts = forum.likes.groupBy("question_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(18))).alias("num_likes")
    )
    return ranked_top_n(counts, int(n), [F.col("num_likes").desc(), F.col("question_id").asc()]).orderBy("rank")


APPROX_MOST_LIKED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_likes DESC, question_id) AS INTEGER) AS rank,
       question_id, num_likes
FROM c ORDER BY num_likes DESC, question_id LIMIT 10
"""
