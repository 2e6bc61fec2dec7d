"""Which rows go when users are erased: all that they wrote and all that depends on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.storage import checkpoint
from agora.sources.tables import Forum


def with_descendants(links: DataFrame, first: DataFrame) -> DataFrame:
    """``id`` of the replies in ``first`` and of all replies below them, at any depth.

    ``links``: ``id`` and ``parent_id`` of every reply, one row per id. Every reply looks
    at the ancestor it points to, takes over what is known of it, and else points to
    that one's own ancestor. So distances double each round. Each round settles some
    replies until only loops without any erased reply are left.
    """
    marks = first.select("id", F.lit(True).alias("gone")).distinct()
    known = links.join(marks, "id", "left")
    # gone: true (erased), false (stays) or null (not known yet).
    state = checkpoint(known.select("id", "parent_id", F.coalesce("gone", F.when(F.col("parent_id").isNull(), False)).alias("gone")))
    left = state.where("gone is null").count()
    while left:
        above = state.select(F.col("id").alias("parent_id"), F.col("parent_id").alias("next"), F.col("gone").alias("above"), F.lit(True).alias("found"))
        moved = state.where("gone is null").join(above, "parent_id", "left")
        gone = F.when(F.col("found").isNull(), False).otherwise(F.col("above"))
        moved = moved.select("id", F.col("next").alias("parent_id"), gone.alias("gone"))
        state = checkpoint(state.where("gone is not null").unionByName(moved))
        before, left = left, state.where("gone is null").count()
        if left == before:
            break
    return state.where("gone").select("id")


def dependent_rows(forum: Forum, requests: DataFrame) -> dict[str, DataFrame]:
    """For each forum table the ``id`` of every row to erase, each once.

    ``requests``: ``id`` of users. Erased are those that exist, their questions, the
    replies, follows and likes by these users or on these questions, and all replies
    below an erased one. Rows whose references led nowhere before are left alone.
    """
    users = forum.users.select("id").join(requests.select("id"), "id", "left_semi").distinct()
    owners = users.select(F.col("id").alias("owner"))

    def of(table: str, column: str, keys: DataFrame) -> DataFrame:
        rows = forum.table(table).select("id", F.col(column).alias("owner"))
        return rows.join(keys, "owner", "left_semi").select("id")

    questions = checkpoint(of("questions", "author_id", owners).distinct())
    asked = questions.select(F.col("id").alias("owner"))

    def by_either(table: str) -> DataFrame:
        return of(table, "user_id", owners).unionByName(of(table, "question_id", asked)).distinct()

    links = forum.distinct("replies").select("id", "parent_id")
    return {
        "users": users,
        "questions": questions,
        "replies": with_descendants(links, by_either("replies")),
        "question_followers": by_either("question_followers"),
        "question_likes": by_either("question_likes"),
    }
