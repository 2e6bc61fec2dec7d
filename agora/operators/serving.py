"""Serving tables: one denormalized row per question, and per-user reply feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import top_k_per_group
from agora.sources.tables import Forum

REPLY_ELEMENT = "struct<reply_id:bigint,parent_id:bigint,user_id:bigint,body:string,created_at:timestamp>"


def question_pages(forum: Forum) -> DataFrame:
    """One serving row per question with its author, counts and nested replies.

    Replies are gathered per question with a grouped ``collect_list`` and
    sorted by (created_at, reply id). A page is one row by definition, so a
    question's replies necessarily end up together in its row; everything
    else (counts, names) is computed by grouped aggregation before joining.
    """
    likes = forum.distinct("question_likes").select("question_id", F.lit("like").alias("kind"))
    follows = forum.distinct("question_followers").select("question_id", F.lit("follow").alias("kind"))
    counts = likes.unionByName(follows).groupBy("question_id").agg(
        F.count_if(F.col("kind") == "like").alias("num_likes"),
        F.count_if(F.col("kind") == "follow").alias("num_follows"),
    )
    replies = forum.distinct("replies")
    nested = replies.groupBy("question_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("created_at").alias("created_at_key"),
                    F.col("id").alias("reply_id"),
                    "parent_id",
                    "user_id",
                    "body",
                    "created_at",
                )
            )
        ).alias("sorted")
    )
    nested = nested.select(
        "question_id",
        F.transform(
            "sorted",
            lambda e: F.struct(
                e["reply_id"].alias("reply_id"),
                e["parent_id"].alias("parent_id"),
                e["user_id"].alias("user_id"),
                e["body"].alias("body"),
                e["created_at"].alias("created_at"),
            ),
        ).alias("replies"),
    )
    q = forum.questions.select(
        F.col("id").alias("question_id"), "title", "body", "created_at", "author_id"
    )
    u = forum.users.select(F.col("id").alias("u_id"), "fname", "lname")
    out = (
        q.join(u, q["author_id"] == u["u_id"], "left")
        .join(counts, "question_id", "left")
        .join(nested, "question_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "question_id",
        "title",
        "body",
        "created_at",
        F.col("fname").alias("author_fname"),
        F.col("lname").alias("author_lname"),
        F.coalesce("num_likes", zero).alias("num_likes"),
        F.coalesce("num_follows", zero).alias("num_follows"),
        F.coalesce("replies", F.array().cast(f"array<{REPLY_ELEMENT}>")).alias("replies"),
    )


QUESTION_PAGES_SQL = """
WITH l AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_likes GROUP BY 1),
f AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_followers GROUP BY 1),
r AS (SELECT question_id,
        list({'reply_id': id, 'parent_id': parent_id, 'user_id': user_id, 'body': body,
              'created_at': created_at} ORDER BY created_at, id) AS replies
      FROM (SELECT DISTINCT * FROM replies) GROUP BY 1)
SELECT q.id AS question_id, q.title, q.body, q.created_at,
       u.fname AS author_fname, u.lname AS author_lname,
       COALESCE(l.n, 0) AS num_likes, COALESCE(f.n, 0) AS num_follows,
       COALESCE(r.replies, []) AS replies
FROM questions q
LEFT JOIN users u ON u.id = q.author_id
LEFT JOIN l ON l.question_id = q.id
LEFT JOIN f ON f.question_id = q.id
LEFT JOIN r ON r.question_id = q.id
"""


FEED_SIZE = 20


def user_reply_feed(forum: Forum, size: int = FEED_SIZE) -> DataFrame:
    """For every user, the ``size`` newest replies by others on questions they follow.

    A user follows a question from their earliest timed follow of it. Without
    pairing every follower with every reply of a question: a user's feed
    from one question lies among the question's newest ``size + m`` replies,
    ``m`` being the user's own replies there (own replies are skipped), so
    each question keeps only that many newest replies (ranked in salted
    parts, so a hot question is ranked by many tasks) before meeting its
    followers. Each user's feed is then ranked newest first, ties to the
    larger reply id.
    """
    follows = forum.follows.where(F.col("created_at").isNotNull())
    starts = follows.groupBy("user_id", "question_id").agg(F.min("created_at").alias("start"))
    replies = forum.distinct("replies").select(
        F.col("id").alias("reply_id"), "question_id", F.col("user_id").alias("author_id"), "created_at"
    )
    own = replies.groupBy(F.col("author_id").alias("user_id"), "question_id").agg(
        F.count(F.lit(1)).alias("own")
    )
    followers = starts.join(own, ["user_id", "question_id"], "left").withColumn(
        "own", F.coalesce("own", F.lit(0))
    )
    need = followers.groupBy("question_id").agg((F.max("own") + F.lit(size)).alias("keep"))
    newest_first = [F.col("created_at").desc(), F.col("reply_id").desc()]
    recent = top_k_per_group(
        replies.join(need, "question_id"), ["question_id"], newest_first, "keep", "q_rank", ["reply_id"]
    )
    # Range join on rank, bucketed: a follower needs ranks 1 .. own + size
    # of the question, so it meets only the rank buckets covering those,
    # never every kept reply of the question.
    width = F.lit(size)
    needs = followers.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.floor((F.col("own") + width - 1) / width).cast("int")))
    )
    ranked = recent.drop("keep").withColumn("bucket", F.floor((F.col("q_rank") - 1) / width).cast("int"))
    cand = needs.join(ranked, ["question_id", "bucket"]).where(
        (F.col("q_rank") <= F.col("own") + width)
        & (F.col("created_at") > F.col("start"))
        & (F.col("author_id") != F.col("user_id"))
    )
    feed = top_k_per_group(
        cand.select("user_id", "reply_id", "question_id", "created_at"),
        ["user_id"],
        newest_first,
        size,
        "position",
        ["question_id"],
    )
    return feed.select("user_id", "reply_id", "question_id", "created_at", "position")


USER_REPLY_FEED_SQL = """
WITH s AS (SELECT user_id, question_id, MIN(created_at) AS start FROM question_followers
           WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT DISTINCT id, question_id, user_id, created_at FROM replies),
c AS (SELECT s.user_id, r.id AS reply_id, r.question_id, r.created_at,
             ROW_NUMBER() OVER (PARTITION BY s.user_id ORDER BY r.created_at DESC, r.id DESC) AS position
      FROM s JOIN r ON r.question_id = s.question_id
      WHERE r.created_at > s.start AND r.user_id <> s.user_id)
SELECT user_id, reply_id, question_id, created_at, CAST(position AS INTEGER) AS position
FROM c WHERE position <= 20
"""
