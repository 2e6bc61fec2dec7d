"""Runnable batch jobs: read a folder of forum tables, return a DataFrame.

Every job takes ``(spark, path)`` plus optional parameters with defaults, so
it can be scheduled as is. ``path`` holds one ``<table>.parquet`` per table,
or is a :class:`~agora.sources.tables.Forum` such as a published snapshot set
(:func:`agora.plans.refresh.read_published`), whose tables already hold one
row per id so no job spends a shuffle removing copies again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import (
    activity,
    graph,
    lookups,
    metrics,
    quality,
    rankings,
    reach,
    relations,
    saves,
    serving,
    sessions,
    suggestions,
    threads,
)
from agora.sources.storage import stored_table
from agora.sources.tables import Forum


def _forum(spark: SparkSession, path: str | Forum) -> Forum:
    return path if isinstance(path, Forum) else Forum.read(spark, path)


# Scans of whole tables, as stored.
def users_all(spark: SparkSession, path: str) -> DataFrame:
    return lookups.scan(_forum(spark, path), "users")


def questions_all(spark: SparkSession, path: str) -> DataFrame:
    return lookups.scan(_forum(spark, path), "questions")


def follows_all(spark: SparkSession, path: str) -> DataFrame:
    return lookups.scan(_forum(spark, path), "question_followers")


def replies_all(spark: SparkSession, path: str) -> DataFrame:
    return lookups.scan(_forum(spark, path), "replies")


def likes_all(spark: SparkSession, path: str) -> DataFrame:
    return lookups.scan(_forum(spark, path), "question_likes")


# Lookups.
def find_by_id(spark: SparkSession, path: str, ids=lookups.DEFAULT_QUESTION_IDS, table="questions") -> DataFrame:
    return lookups.find_by_id(_forum(spark, path), ids, table)


def find_by_column(spark: SparkSession, path: str, table="replies", column="question_id", value="7") -> DataFrame:
    return lookups.find_by_column(_forum(spark, path), table, column, value)


def users_by_name(spark: SparkSession, path: str, fname: str | None = None, lname: str | None = None) -> DataFrame:
    """Users with the given names; by default the names of user 1."""
    forum = _forum(spark, path)
    if fname is None or lname is None:
        row = forum.users.where(F.col("id") == 1).select("fname", "lname").first()
        if row is None:
            return forum.users.limit(0)
        fname = row["fname"] if fname is None else fname
        lname = row["lname"] if lname is None else lname
    return lookups.users_by_name(forum, fname, lname)


def questions_by_author(spark: SparkSession, path: str, author_ids=lookups.DEFAULT_KEY_RANGE) -> DataFrame:
    return lookups.questions_by_author(_forum(spark, path), author_ids)


def replies_by_question(spark: SparkSession, path: str, question_ids=lookups.DEFAULT_KEY_RANGE) -> DataFrame:
    return lookups.replies_by_question(_forum(spark, path), question_ids)


def replies_by_user(spark: SparkSession, path: str, user_ids=lookups.DEFAULT_KEY_RANGE) -> DataFrame:
    return lookups.replies_by_user(_forum(spark, path), user_ids)


# Relationships.
def user_authored_questions(spark: SparkSession, path: str) -> DataFrame:
    return relations.user_authored_questions(_forum(spark, path))


def user_authored_replies(spark: SparkSession, path: str) -> DataFrame:
    return relations.user_authored_replies(_forum(spark, path))


def question_author(spark: SparkSession, path: str) -> DataFrame:
    return relations.question_author(_forum(spark, path))


def question_replies(spark: SparkSession, path: str) -> DataFrame:
    return relations.question_replies(_forum(spark, path))


def reply_author(spark: SparkSession, path: str) -> DataFrame:
    return relations.reply_author(_forum(spark, path))


def reply_question(spark: SparkSession, path: str) -> DataFrame:
    return relations.reply_question(_forum(spark, path))


def reply_parent(spark: SparkSession, path: str) -> DataFrame:
    return relations.reply_parent(_forum(spark, path))


def reply_children(spark: SparkSession, path: str) -> DataFrame:
    return relations.reply_children(_forum(spark, path))


def reply_parent_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return relations.reply_parent_mismatch(_forum(spark, path))


def question_follower_users(spark: SparkSession, path: str) -> DataFrame:
    return relations.question_follower_users(_forum(spark, path))


def user_followed_questions(spark: SparkSession, path: str) -> DataFrame:
    return relations.user_followed_questions(_forum(spark, path))


def question_likers(spark: SparkSession, path: str) -> DataFrame:
    return relations.question_likers(_forum(spark, path))


def user_liked_questions(spark: SparkSession, path: str) -> DataFrame:
    return relations.user_liked_questions(_forum(spark, path))


def self_likes(spark: SparkSession, path: str) -> DataFrame:
    return relations.self_likes(_forum(spark, path))


# Counts and summaries.
def question_like_counts(spark: SparkSession, path: str) -> DataFrame:
    return metrics.question_like_counts(_forum(spark, path))


def question_follow_counts(spark: SparkSession, path: str) -> DataFrame:
    return metrics.question_follow_counts(_forum(spark, path))


def user_average_karma(spark: SparkSession, path: str) -> DataFrame:
    return metrics.user_average_karma(_forum(spark, path))


def author_likes_received(spark: SparkSession, path: str) -> DataFrame:
    return metrics.author_likes_received(_forum(spark, path))


def top_question_per_author(spark: SparkSession, path: str) -> DataFrame:
    return metrics.top_question_per_author(_forum(spark, path))


def question_summary(spark: SparkSession, path: str) -> DataFrame:
    return metrics.question_summary(_forum(spark, path))


def user_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    return metrics.user_activity_summary(_forum(spark, path))


def repeated_likes(spark: SparkSession, path: str) -> DataFrame:
    return metrics.repeated_likes(_forum(spark, path))


def repeated_follows(spark: SparkSession, path: str) -> DataFrame:
    return metrics.repeated_follows(_forum(spark, path))


def unanswered_questions(spark: SparkSession, path: str) -> DataFrame:
    return metrics.unanswered_questions(_forum(spark, path))


def inactive_users(spark: SparkSession, path: str) -> DataFrame:
    return metrics.inactive_users(_forum(spark, path))


# Rankings.
def most_liked_questions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.most_liked_questions(_forum(spark, path), n)


def most_followed_questions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.most_followed_questions(_forum(spark, path), n)


def most_replied_questions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.most_replied_questions(_forum(spark, path), n)


def most_active_repliers(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.most_active_repliers(_forum(spark, path), n)


def top_authors_by_likes(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.top_authors_by_likes(_forum(spark, path), n)


def trending_questions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.trending_questions(_forum(spark, path), n)


def approx_most_liked_questions(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return rankings.approx_most_liked_questions(_forum(spark, path), n)


# Audits.
def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(_forum(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_not_null(_forum(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(_forum(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_lengths(_forum(spark, path))


def orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_rows(_forum(spark, path))


def name_text_issues(spark: SparkSession, path: str) -> DataFrame:
    return quality.name_text_issues(_forum(spark, path))


def check_save_batches(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_save_batches(_forum(spark, path))


# Activity over time.
def daily_like_counts(spark: SparkSession, path: str) -> DataFrame:
    return activity.daily_like_counts(_forum(spark, path))


def monthly_forum_activity(spark: SparkSession, path: str) -> DataFrame:
    return activity.monthly_forum_activity(_forum(spark, path))


def monthly_user_retention(spark: SparkSession, path: str) -> DataFrame:
    return activity.monthly_user_retention(_forum(spark, path))


def question_first_reply(spark: SparkSession, path: str) -> DataFrame:
    return activity.question_first_reply(_forum(spark, path))


def approx_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    return activity.approx_daily_active_users(_forum(spark, path))


def approx_distinct_likers(spark: SparkSession, path: str) -> DataFrame:
    return activity.approx_distinct_likers(_forum(spark, path))


def like_count_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return activity.like_count_percentiles(_forum(spark, path))


def approx_like_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return activity.approx_like_percentiles(_forum(spark, path))


# Reply threads.
def reply_thread_roots(spark: SparkSession, path: str) -> DataFrame:
    return threads.reply_thread_roots(_forum(spark, path))


def reply_ancestors(spark: SparkSession, path: str) -> DataFrame:
    return threads.reply_ancestors(_forum(spark, path))


def reply_subtree_sizes(spark: SparkSession, path: str) -> DataFrame:
    return threads.reply_subtree_sizes(_forum(spark, path))


def question_thread_stats(spark: SparkSession, path: str) -> DataFrame:
    return threads.question_thread_stats(_forum(spark, path))


# Serving tables, graphs and name groups.
def question_pages_table(spark: SparkSession, path: str) -> DataFrame:
    """question_pages computed without writing (for inspection)."""
    return serving.question_pages(_forum(spark, path))


def user_reply_feed(spark: SparkSession, path: str) -> DataFrame:
    return serving.user_reply_feed(_forum(spark, path))


def co_liked_questions(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    return graph.co_liked_questions(_forum(spark, path), n)


def follower_overlap_authors(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    return graph.follower_overlap_authors(_forum(spark, path), n)


def reciprocal_likers(spark: SparkSession, path: str) -> DataFrame:
    return graph.reciprocal_likers(_forum(spark, path))


def author_like_rank(spark: SparkSession, path: str) -> DataFrame:
    return graph.author_like_rank(_forum(spark, path))


def similar_name_users(spark: SparkSession, path: str) -> DataFrame:
    return quality.similar_name_users(_forum(spark, path))


def reply_thread_widths(spark: SparkSession, path: str) -> DataFrame:
    return threads.reply_thread_widths(_forum(spark, path))


def question_follower_likes(spark: SparkSession, path: str) -> DataFrame:
    return metrics.question_follower_likes(_forum(spark, path))


def monthly_reply_times(spark: SparkSession, path: str) -> DataFrame:
    return activity.monthly_reply_times(_forum(spark, path))


def similar_existing_questions(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    return suggestions.similar_existing_questions(_forum(spark, path), n)


def like_bursts(spark: SparkSession, path: str, minutes: int = 10) -> DataFrame:
    return activity.like_bursts(_forum(spark, path), minutes)


def liker_triangles(spark: SparkSession, path: str) -> DataFrame:
    return graph.liker_triangles(_forum(spark, path))


def reply_question_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Which version of its question each reply answered, from the stored questions and the batch of edits."""
    forum = _forum(spark, path)
    history = saves.question_revisions(forum.questions, forum.table("question_saves"), forum.users)
    return saves.reply_question_revisions(forum.distinct("replies"), stored_table(history, "revisions"))


def user_sessions(spark: SparkSession, path: str) -> DataFrame:
    return sessions.user_sessions(_forum(spark, path))


def question_reach_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Different followers of the questions of every span of months, from stored follower sets."""
    forum = _forum(spark, path)
    sets = stored_table(reach.follower_sets(forum), "follower_sets")
    return reach.question_reach_by_period(forum.questions, sets)
