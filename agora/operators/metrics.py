"""Per-question and per-user counts.

Pattern used throughout: remove copies with a shuffle on the row id (even
whatever the skew), aggregate with map-side partial aggregation (a question
holding a tenth of all likes collapses to one partial row per task), and only
then join the small per-key result onto the entity table. Aggregating before
joining keeps hot keys out of every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.tables import Forum


def _count_by_question_from_existing_users(forum: Forum, table: str, out: str) -> DataFrame:
    rows = forum.distinct(table)
    # Pre-aggregate to (question, user) pairs so repeated likes of one user
    # shrink before the existence check joins on user_id.
    pairs = rows.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    users = forum.users.select(F.col("id").alias("u_id"))
    pairs = pairs.join(users, pairs["user_id"] == users["u_id"], "left_semi")
    counts = pairs.groupBy("question_id").agg(F.sum("n").alias("n"))
    q = forum.questions.select(F.col("id").alias("question_id"))
    return q.join(counts, "question_id", "left").select(
        "question_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias(out)
    )


def question_like_counts(forum: Forum) -> DataFrame:
    """Likes on every question from users that exist; 0 when none."""
    return _count_by_question_from_existing_users(forum, "question_likes", "num_likes")


QUESTION_LIKE_COUNTS_SQL = """
SELECT q.id AS question_id, COUNT(DISTINCT l.id) AS num_likes
FROM questions q
LEFT JOIN (SELECT * FROM question_likes WHERE user_id IN (SELECT id FROM users)) l
  ON l.question_id = q.id
GROUP BY q.id
"""


def question_follow_counts(forum: Forum) -> DataFrame:
    """Follows on every question from users that exist; 0 when none."""
    return _count_by_question_from_existing_users(forum, "question_followers", "num_follows")


QUESTION_FOLLOW_COUNTS_SQL = """
SELECT q.id AS question_id, COUNT(DISTINCT f.id) AS num_follows
FROM questions q
LEFT JOIN (SELECT * FROM question_followers WHERE user_id IN (SELECT id FROM users)) f
  ON f.question_id = q.id
GROUP BY q.id
"""


def user_average_karma(forum: Forum) -> DataFrame:
    """Mean number of likes each user gave per question they liked.

    This measures likes *given*, not received: for every user, distinct like
    ids divided by distinct liked questions. NULL for a user who liked
    nothing; never below 1 otherwise. Liked questions need not exist.
    """
    pairs = (
        forum.distinct("question_likes")
        .groupBy("user_id", "question_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = pairs.groupBy("user_id").agg((F.sum("n") / F.count(F.lit(1))).alias("average_karma"))
    users = forum.users.select(F.col("id").alias("user_id"))
    return users.join(per_user, "user_id", "left").select(
        "user_id", F.col("average_karma").cast("double")
    )


USER_AVERAGE_KARMA_SQL = """
SELECT u.id AS user_id,
       CAST(COUNT(DISTINCT l.id) AS DOUBLE) / NULLIF(COUNT(DISTINCT l.question_id), 0) AS average_karma
FROM users u LEFT JOIN question_likes l ON l.user_id = u.id
GROUP BY u.id
"""


def like_counts_by_question(forum: Forum) -> DataFrame:
    """Distinct like ids per question_id, from any user, existing question or not."""
    return forum.distinct("question_likes").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_likes")
    )


def question_like_totals(forum: Forum) -> DataFrame:
    """Every existing question with its like count from any user (0 when none)."""
    counts = like_counts_by_question(forum)
    q = forum.questions.select(F.col("id").alias("question_id"), "author_id")
    return q.join(counts, "question_id", "left").select(
        "question_id", "author_id", F.coalesce("num_likes", F.lit(0)).cast("bigint").alias("num_likes")
    )


def author_likes_received(forum: Forum) -> DataFrame:
    """For every user: questions written, likes those drew, and their ratio."""
    per_q = question_like_totals(forum)
    per_author = per_q.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("questions_authored"), F.sum("num_likes").alias("likes_received")
    )
    users = forum.users.select(F.col("id").alias("user_id"))
    joined = users.join(per_author, users["user_id"] == per_author["author_id"], "left")
    qa = F.coalesce("questions_authored", F.lit(0)).cast("bigint")
    lr = F.coalesce("likes_received", F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        qa.alias("questions_authored"),
        lr.alias("likes_received"),
        F.when(qa > 0, lr / qa).cast("double").alias("avg_likes_per_question"),
    )


AUTHOR_LIKES_RECEIVED_SQL = """
WITH lq AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_likes GROUP BY question_id),
pa AS (
  SELECT q.author_id, COUNT(*) AS qa, SUM(COALESCE(lq.n, 0)) AS lr
  FROM questions q LEFT JOIN lq ON lq.question_id = q.id GROUP BY q.author_id)
SELECT u.id AS user_id, COALESCE(pa.qa, 0) AS questions_authored,
       CAST(COALESCE(pa.lr, 0) AS BIGINT) AS likes_received,
       CASE WHEN pa.qa > 0 THEN pa.lr / pa.qa END AS avg_likes_per_question
FROM users u LEFT JOIN pa ON pa.author_id = u.id
"""


def top_question_per_author(forum: Forum) -> DataFrame:
    """Every author's most-liked question, ties to the smaller question id.

    A grouped max over a (likes, -id) struct instead of a ranking window, so
    an author with a third of all questions is reduced map-side rather than
    sorted in one task.
    """
    per_q = question_like_totals(forum)
    best = per_q.groupBy("author_id").agg(
        F.max(F.struct(F.col("num_likes"), (-F.col("question_id")).alias("neg_id"))).alias("b")
    )
    return best.select(
        "author_id",
        (-F.col("b.neg_id")).alias("question_id"),
        F.col("b.num_likes").alias("num_likes"),
    )


TOP_QUESTION_PER_AUTHOR_SQL = """
WITH lq AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_likes GROUP BY question_id),
pq AS (SELECT q.author_id, q.id AS question_id, COALESCE(lq.n, 0) AS num_likes
       FROM questions q LEFT JOIN lq ON lq.question_id = q.id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY author_id ORDER BY num_likes DESC, question_id) AS rn
      FROM pq)
SELECT author_id, question_id, num_likes FROM r WHERE rn = 1
"""


def _kind_rows(forum: Forum, key: str) -> DataFrame:
    """Likes, follows and replies as one narrow table keyed by ``key``."""
    likes = forum.distinct("question_likes").select(
        F.col(key).alias("k"), F.lit("like").alias("kind"), "created_at", "question_id",
        F.lit(False).alias("is_root"),
    )
    follows = forum.distinct("question_followers").select(
        F.col(key).alias("k"), F.lit("follow").alias("kind"), "created_at", "question_id",
        F.lit(False).alias("is_root"),
    )
    replies = forum.distinct("replies").select(
        F.col(key).alias("k"), F.lit("reply").alias("kind"), "created_at", "question_id",
        F.col("parent_id").isNull().alias("is_root"),
    )
    return likes.unionByName(follows).unionByName(replies)


def question_summary(forum: Forum) -> DataFrame:
    """One overview row per question.

    Likes, follows and replies are unioned into one narrow table and reduced
    in a single grouped aggregation, so the questions table is joined once.
    """
    rows = _kind_rows(forum, "question_id")
    agg = rows.groupBy("k").agg(
        F.count_if(F.col("kind") == "like").alias("num_likes"),
        F.count_if(F.col("kind") == "follow").alias("num_follows"),
        F.count_if(F.col("kind") == "reply").alias("num_replies"),
        F.count_if(F.col("is_root")).alias("num_root_replies"),
        F.max("created_at").alias("last_child_at"),
    )
    q = forum.questions.select(
        F.col("id").alias("question_id"), "title", "author_id", F.col("created_at").alias("q_at")
    )
    u = forum.users.select(F.col("id").alias("u_id"), "fname", "lname")
    out = q.join(agg, q["question_id"] == agg["k"], "left").join(
        u, q["author_id"] == u["u_id"], "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "question_id",
        "title",
        F.col("fname").alias("author_fname"),
        F.col("lname").alias("author_lname"),
        F.coalesce("num_likes", zero).alias("num_likes"),
        F.coalesce("num_follows", zero).alias("num_follows"),
        F.coalesce("num_replies", zero).alias("num_replies"),
        F.coalesce("num_root_replies", zero).alias("num_root_replies"),
        F.greatest("q_at", "last_child_at").alias("last_activity_at"),
    )


QUESTION_SUMMARY_SQL = """
WITH l AS (SELECT question_id, COUNT(DISTINCT id) AS n, MAX(created_at) AS t FROM question_likes GROUP BY 1),
f AS (SELECT question_id, COUNT(DISTINCT id) AS n, MAX(created_at) AS t FROM question_followers GROUP BY 1),
r AS (SELECT question_id, COUNT(DISTINCT id) AS n,
             COUNT(DISTINCT CASE WHEN parent_id IS NULL THEN id END) AS roots,
             MAX(created_at) AS t FROM replies GROUP BY 1)
SELECT q.id AS question_id, q.title, u.fname AS author_fname, u.lname AS author_lname,
       COALESCE(l.n, 0) AS num_likes, COALESCE(f.n, 0) AS num_follows,
       COALESCE(r.n, 0) AS num_replies, COALESCE(r.roots, 0) AS num_root_replies,
       GREATEST(q.created_at, l.t, f.t, r.t) AS last_activity_at
FROM questions q
LEFT JOIN users u ON u.id = q.author_id
LEFT JOIN l ON l.question_id = q.id
LEFT JOIN f ON f.question_id = q.id
LEFT JOIN r ON r.question_id = q.id
"""


def user_activity_summary(forum: Forum) -> DataFrame:
    """One overview row per user: questions, replies, likes and follows given."""
    rows = _kind_rows(forum, "user_id")
    authored = forum.questions.select(
        F.col("author_id").alias("k"), F.lit("question").alias("kind"), "created_at",
        F.col("id").alias("question_id"), F.lit(False).alias("is_root"),
    )
    agg = rows.unionByName(authored).groupBy("k").agg(
        F.count_if(F.col("kind") == "question").alias("questions_authored"),
        F.count_if(F.col("kind") == "reply").alias("replies_written"),
        F.count_if(F.col("kind") == "like").alias("likes_given"),
        F.count_if(F.col("kind") == "follow").alias("follows_made"),
        F.count_distinct(F.when(F.col("kind") == "like", F.col("question_id"))).alias("questions_liked"),
    )
    users = forum.users.select(F.col("id").alias("user_id"))
    out = users.join(agg, users["user_id"] == agg["k"], "left")
    zero = F.lit(0).cast("bigint")
    cols = ["questions_authored", "replies_written", "likes_given", "follows_made", "questions_liked"]
    return out.select("user_id", *[F.coalesce(c, zero).alias(c) for c in cols])


USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id,
  (SELECT COUNT(*) FROM questions q WHERE q.author_id = u.id) AS questions_authored,
  (SELECT COUNT(DISTINCT r.id) FROM replies r WHERE r.user_id = u.id) AS replies_written,
  (SELECT COUNT(DISTINCT l.id) FROM question_likes l WHERE l.user_id = u.id) AS likes_given,
  (SELECT COUNT(DISTINCT f.id) FROM question_followers f WHERE f.user_id = u.id) AS follows_made,
  (SELECT COUNT(DISTINCT l.question_id) FROM question_likes l WHERE l.user_id = u.id) AS questions_liked
FROM users u
"""


def repeated_pairs(forum: Forum, table: str, count_name: str, first_name: str) -> DataFrame:
    rows = forum.distinct(table)
    return (
        rows.groupBy("user_id", "question_id")
        .agg(F.count(F.lit(1)).alias(count_name), F.min("id").alias(first_name))
        .where(F.col(count_name) >= 2)
    )


def repeated_likes(forum: Forum) -> DataFrame:
    """(user, question) pairs holding two or more like ids."""
    return repeated_pairs(forum, "question_likes", "num_likes", "first_like_id")


REPEATED_LIKES_SQL = """
SELECT user_id, question_id, COUNT(DISTINCT id) AS num_likes, MIN(id) AS first_like_id
FROM question_likes GROUP BY user_id, question_id HAVING COUNT(DISTINCT id) >= 2
"""


def repeated_follows(forum: Forum) -> DataFrame:
    """(user, question) pairs followed under two or more follow ids."""
    return repeated_pairs(forum, "question_followers", "num_follows", "first_follow_id")


REPEATED_FOLLOWS_SQL = """
SELECT user_id, question_id, COUNT(DISTINCT id) AS num_follows, MIN(id) AS first_follow_id
FROM question_followers GROUP BY user_id, question_id HAVING COUNT(DISTINCT id) >= 2
"""


def unanswered_questions(forum: Forum) -> DataFrame:
    """Existing questions that no reply row points at."""
    answered = forum.replies.select(F.col("question_id").alias("r_q")).distinct()
    q = forum.questions
    return q.join(answered, q["id"] == answered["r_q"], "left_anti").select(
        F.col("id").alias("question_id"), "title", "author_id", "created_at"
    )


UNANSWERED_QUESTIONS_SQL = """
SELECT q.id AS question_id, q.title, q.author_id, q.created_at
FROM questions q WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
"""


def inactive_users(forum: Forum) -> DataFrame:
    """Users who wrote, replied, liked and followed nothing.

    The ids of everyone active are reduced to distinct values first (map-side,
    so a user with millions of likes is one row per task) and then anti-joined
    once, keeping hot users out of the join.
    """
    active = (
        forum.questions.select(F.col("author_id").alias("a"))
        .unionByName(forum.replies.select(F.col("user_id").alias("a")))
        .unionByName(forum.likes.select(F.col("user_id").alias("a")))
        .unionByName(forum.follows.select(F.col("user_id").alias("a")))
        .where(F.col("a").isNotNull())
        .distinct()
    )
    u = forum.users
    return u.join(active, u["id"] == active["a"], "left_anti").select(
        F.col("id").alias("user_id"), "fname", "lname"
    )


INACTIVE_USERS_SQL = """
SELECT u.id AS user_id, u.fname, u.lname FROM users u
WHERE u.id NOT IN (
  SELECT author_id FROM questions WHERE author_id IS NOT NULL
  UNION SELECT user_id FROM replies WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM question_likes WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM question_followers WHERE user_id IS NOT NULL)
"""


def question_follower_likes(forum: Forum) -> DataFrame:
    """How many of each question's followers also like it.

    One row per existing question: num_followers and num_likers (distinct
    users with a follow, resp. like, row on it; users need not exist) and
    followers_who_liked (users with both). Follows and likes are reduced to
    distinct (user, question) pairs and matched on both keys, so neither a
    hot question nor a hot user lands in one task.
    """
    f = forum.follows.select("user_id", "question_id").distinct().withColumn("f", F.lit(True))
    lk = forum.likes.select("user_id", "question_id").distinct().withColumn("l", F.lit(True))
    both = f.join(lk, ["user_id", "question_id"], "full_outer")
    per_q = both.groupBy("question_id").agg(
        F.count_if(F.col("f")).alias("num_followers"),
        F.count_if(F.col("l")).alias("num_likers"),
        F.count_if(F.col("f") & F.col("l")).alias("followers_who_liked"),
    )
    q = forum.questions.select(F.col("id").alias("question_id"))
    zero = F.lit(0).cast("bigint")
    return q.join(per_q, "question_id", "left").select(
        "question_id",
        F.coalesce("num_followers", zero).alias("num_followers"),
        F.coalesce("num_likers", zero).alias("num_likers"),
        F.coalesce("followers_who_liked", zero).alias("followers_who_liked"),
    )


QUESTION_FOLLOWER_LIKES_SQL = """
WITH f AS (SELECT DISTINCT user_id, question_id FROM question_followers),
l AS (SELECT DISTINCT user_id, question_id FROM question_likes)
SELECT q.id AS question_id,
  (SELECT COUNT(*) FROM f WHERE f.question_id = q.id) AS num_followers,
  (SELECT COUNT(*) FROM l WHERE l.question_id = q.id) AS num_likers,
  (SELECT COUNT(*) FROM f JOIN l USING (user_id, question_id) WHERE f.question_id = q.id) AS followers_who_liked
FROM questions q
"""
