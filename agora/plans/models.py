"""Jobs that learn from the forum's past, store what they learnt, and measure it on what came later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import recommend
from agora.sources.storage import fresh_folder, stored_table, write_snapshot
from agora.sources.tables import Forum

LEARN_UNTIL = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def question_recommendations(
    spark: SparkSession, path: str | Forum, out: str | None = None, until: dt.datetime = LEARN_UNTIL, n: int = 10
) -> DataFrame:
    """Recommend ``n`` questions to everyone who liked one before ``until``.

    Stores in the new folder ``out`` the recommendations, the ``model``, the numbers it
    knows users and questions by, and ``report``: how many of the pairs liked later were
    recommended, and how many would be if everyone got the questions with the most likers.
    """
    forum = path if isinstance(path, Forum) else Forum.read(spark, path)
    out = (out or fresh_folder(spark, "question_recommendations")).rstrip("/")
    existing = forum.questions.select(F.col("id").alias("question_id"))
    liked = forum.likes.join(existing, "question_id", "left_semi").groupBy("user_id", "question_id")
    # Timestamps are compared as numbers, whatever the session's time zone.
    cut = int(until.timestamp()) * 1_000_000
    at = F.unix_micros(F.col("created_at").cast("timestamp"))
    pairs = liked.agg(F.coalesce(F.bool_or(at < cut), F.lit(False)).alias("earlier"), F.coalesce(F.bool_or(at >= cut), F.lit(False)).alias("later"))
    pairs = stored_table(pairs, "pairs")
    earlier = pairs.where("earlier").select("user_id", "question_id")
    if earlier.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, question_id long, score double")
    likes = recommend.number_likes(earlier)
    model = recommend.fit_tastes(likes)
    model.write().save(f"{out}/model")
    write_snapshot(likes.users, f"{out}/users")
    questions = write_snapshot(likes.questions, f"{out}/questions")
    popular = stored_table(recommend.most_liked_unseen(likes, n), "popular")
    found = write_snapshot(recommend.recommend(likes, model, popular, n), f"{out}/recommendations")

    later = pairs.where("later and not earlier").join(likes.users.select("user_id", "who"), "user_id")
    usual = popular.join(questions.select("place", "question_id"), "place").select("who", "question_id", F.lit(1).alias("usual"))
    hits = later.join(found.select("user_id", "question_id", F.lit(1).alias("hit")), ["user_id", "question_id"], "left")
    hits = hits.join(usual, ["who", "question_id"], "left")
    report = hits.agg(F.count(F.lit(1)).alias("liked_later"), F.count("hit").alias("recommended"), F.count("usual").alias("most_liked"))
    write_snapshot(report, f"{out}/report")
    return found
