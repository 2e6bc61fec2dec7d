"""One-hop relationships between forum rows, for every row at once.

Each operator is an equi-join over whole tables. Like and follow rows keep
bag semantics: a user who liked a question under eight ids appears eight
times. Copies of a row (same id) count once: they are removed by a shuffle on
the id, which spreads evenly however hot a question or user is. Joins on a
hot key (a question drawing a tenth of all likes) are left to adaptive
execution, which splits oversized join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.tables import Forum


def _users(forum: Forum) -> DataFrame:
    return forum.users.select(F.col("id").alias("u_id"), "fname", "lname")


def _questions(forum: Forum) -> DataFrame:
    return forum.questions.select(
        F.col("id").alias("q_id"), F.col("title"), F.col("body").alias("q_body"), "author_id"
    )


def user_authored_questions(forum: Forum) -> DataFrame:
    """For every existing user, the questions they wrote."""
    users = forum.users.select(F.col("id").alias("u_id"))
    q = forum.questions
    return q.join(users, q["author_id"] == users["u_id"], "left_semi").select(
        F.col("author_id").alias("user_id"), F.col("id").alias("question_id"), "title", "body"
    )


USER_AUTHORED_QUESTIONS_SQL = """
SELECT q.author_id AS user_id, q.id AS question_id, q.title, q.body
FROM questions q WHERE q.author_id IN (SELECT id FROM users)
"""


def user_authored_replies(forum: Forum) -> DataFrame:
    """For every existing user, the replies they wrote (copies once)."""
    users = forum.users.select(F.col("id").alias("u_id"))
    r = forum.distinct("replies")
    return r.join(users, r["user_id"] == users["u_id"], "left_semi").select(
        "user_id", F.col("id").alias("reply_id"), "body", "parent_id", "question_id"
    )


USER_AUTHORED_REPLIES_SQL = """
SELECT DISTINCT r.user_id, r.id AS reply_id, r.body, r.parent_id, r.question_id
FROM replies r WHERE r.user_id IN (SELECT id FROM users)
"""


def question_author(forum: Forum) -> DataFrame:
    """The author of every question whose author exists, with the name."""
    q = forum.questions.select(F.col("id").alias("question_id"), "author_id")
    u = _users(forum)
    return q.join(u, q["author_id"] == u["u_id"]).select(
        "question_id", F.col("u_id").alias("user_id"), "fname", "lname"
    )


QUESTION_AUTHOR_SQL = """
SELECT q.id AS question_id, u.id AS user_id, u.fname, u.lname
FROM questions q JOIN users u ON q.author_id = u.id
"""


def question_replies(forum: Forum) -> DataFrame:
    """All replies, at every depth, of every existing question."""
    qids = forum.questions.select(F.col("id").alias("q_id"))
    r = forum.distinct("replies")
    return r.join(qids, r["question_id"] == qids["q_id"], "left_semi").select(
        "question_id", F.col("id").alias("reply_id"), "body", "parent_id", "user_id"
    )


QUESTION_REPLIES_SQL = """
SELECT DISTINCT r.question_id, r.id AS reply_id, r.body, r.parent_id, r.user_id
FROM replies r WHERE r.question_id IN (SELECT id FROM questions)
"""


def reply_author(forum: Forum) -> DataFrame:
    """The author of every reply whose author exists, with the name."""
    r = forum.distinct("replies").select(F.col("id").alias("reply_id"), "user_id")
    u = _users(forum)
    return r.join(u, r["user_id"] == u["u_id"]).select("reply_id", "user_id", "fname", "lname")


REPLY_AUTHOR_SQL = """
SELECT DISTINCT r.id AS reply_id, r.user_id, u.fname, u.lname
FROM replies r JOIN users u ON r.user_id = u.id
"""


def reply_question(forum: Forum) -> DataFrame:
    """The question of every reply whose question exists."""
    r = forum.distinct("replies").select(F.col("id").alias("reply_id"), "question_id")
    q = _questions(forum)
    return r.join(q, r["question_id"] == q["q_id"]).select(
        "reply_id", "question_id", "title", F.col("q_body").alias("body"), "author_id"
    )


REPLY_QUESTION_SQL = """
SELECT DISTINCT r.id AS reply_id, r.question_id, q.title, q.body, q.author_id
FROM replies r JOIN questions q ON r.question_id = q.id
"""


def _parent_links(forum: Forum) -> tuple[DataFrame, DataFrame]:
    replies = forum.distinct("replies")
    child = replies.where(F.col("parent_id").isNotNull())
    parent = replies.select(
        F.col("id").alias("p_id"),
        F.col("body").alias("p_body"),
        F.col("parent_id").alias("p_parent_id"),
        F.col("question_id").alias("p_question_id"),
        F.col("user_id").alias("p_user_id"),
    )
    return child, parent


def reply_parent(forum: Forum) -> DataFrame:
    """The direct parent of every reply whose parent exists.

    Roots and replies pointing at a missing reply give no row. The parent may
    sit on another question; it is returned as it is.
    """
    child, parent = _parent_links(forum)
    return child.join(parent, child["parent_id"] == parent["p_id"]).select(
        F.col("id").alias("reply_id"),
        F.col("p_id").alias("parent_id"),
        F.col("p_body").alias("body"),
        F.col("p_parent_id").alias("grandparent_id"),
        F.col("p_question_id").alias("question_id"),
        F.col("p_user_id").alias("user_id"),
    )


REPLY_PARENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM replies)
SELECT c.id AS reply_id, p.id AS parent_id, p.body, p.parent_id AS grandparent_id,
       p.question_id, p.user_id
FROM r c JOIN r p ON c.parent_id = p.id
"""


def reply_children(forum: Forum) -> DataFrame:
    """The direct children of every reply (grandchildren only under their parent)."""
    replies = forum.distinct("replies")
    child = replies.where(F.col("parent_id").isNotNull())
    ids = replies.select(F.col("id").alias("p_id"))
    return child.join(ids, child["parent_id"] == ids["p_id"], "left_semi").select(
        F.col("parent_id").alias("reply_id"),
        F.col("id").alias("child_id"),
        "body",
        "question_id",
        "user_id",
    )


REPLY_CHILDREN_SQL = """
WITH r AS (SELECT DISTINCT * FROM replies)
SELECT p.id AS reply_id, c.id AS child_id, c.body, c.question_id, c.user_id
FROM r c JOIN r p ON c.parent_id = p.id
"""


def reply_parent_mismatch(forum: Forum) -> DataFrame:
    """Replies whose existing parent reply belongs to a different question."""
    child, parent = _parent_links(forum)
    return (
        child.join(parent, child["parent_id"] == parent["p_id"])
        .where(F.col("question_id") != F.col("p_question_id"))
        .select(
            F.col("id").alias("reply_id"),
            "question_id",
            "parent_id",
            F.col("p_question_id").alias("parent_question_id"),
        )
    )


REPLY_PARENT_MISMATCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM replies)
SELECT c.id AS reply_id, c.question_id, c.parent_id, p.question_id AS parent_question_id
FROM r c JOIN r p ON c.parent_id = p.id
WHERE c.question_id <> p.question_id
"""


def question_follower_users(forum: Forum) -> DataFrame:
    """The users following every question, one row per follow id."""
    f = forum.distinct("question_followers")
    u = _users(forum)
    return f.join(u, f["user_id"] == u["u_id"]).select(
        "question_id", F.col("id").alias("follow_id"), "user_id", "fname", "lname"
    )


QUESTION_FOLLOWER_USERS_SQL = """
SELECT DISTINCT f.question_id, f.id AS follow_id, f.user_id, u.fname, u.lname
FROM question_followers f JOIN users u ON f.user_id = u.id
"""


def user_followed_questions(forum: Forum) -> DataFrame:
    """The questions every user follows, one row per follow id."""
    f = forum.distinct("question_followers")
    q = _questions(forum)
    return f.join(q, f["question_id"] == q["q_id"]).select(
        "user_id",
        F.col("id").alias("follow_id"),
        "question_id",
        "title",
        F.col("q_body").alias("body"),
        "author_id",
    )


USER_FOLLOWED_QUESTIONS_SQL = """
SELECT DISTINCT f.user_id, f.id AS follow_id, f.question_id, q.title, q.body, q.author_id
FROM question_followers f JOIN questions q ON f.question_id = q.id
"""


def question_likers(forum: Forum) -> DataFrame:
    """The users who liked every question, one row per like id."""
    lk = forum.distinct("question_likes")
    u = _users(forum)
    return lk.join(u, lk["user_id"] == u["u_id"]).select(
        "question_id", F.col("id").alias("like_id"), "user_id", "fname", "lname"
    )


QUESTION_LIKERS_SQL = """
SELECT DISTINCT l.question_id, l.id AS like_id, l.user_id, u.fname, u.lname
FROM question_likes l JOIN users u ON l.user_id = u.id
"""


def user_liked_questions(forum: Forum) -> DataFrame:
    """The questions every user liked, one row per like id."""
    lk = forum.distinct("question_likes")
    q = _questions(forum)
    return lk.join(q, lk["question_id"] == q["q_id"]).select(
        "user_id",
        F.col("id").alias("like_id"),
        "question_id",
        "title",
        F.col("q_body").alias("body"),
        "author_id",
    )


USER_LIKED_QUESTIONS_SQL = """
SELECT DISTINCT l.user_id, l.id AS like_id, l.question_id, q.title, q.body, q.author_id
FROM question_likes l JOIN questions q ON l.question_id = q.id
"""


def self_likes(forum: Forum) -> DataFrame:
    """Likes that authors gave to their own existing questions.

    Joining on both (question, author) keys spreads a hot question's likes
    over its likers instead of sending them all to one task.
    """
    lk = forum.distinct("question_likes")
    q = forum.questions.select(F.col("id").alias("q_id"), "author_id")
    cond = (lk["question_id"] == q["q_id"]) & (lk["user_id"] == q["author_id"])
    return lk.join(q, cond, "left_semi").select(
        F.col("id").alias("like_id"), "user_id", "question_id"
    )


SELF_LIKES_SQL = """
SELECT DISTINCT l.id AS like_id, l.user_id, l.question_id
FROM question_likes l JOIN questions q ON l.question_id = q.id AND l.user_id = q.author_id
"""
