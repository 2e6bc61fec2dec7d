"""Every batch query against its reference SQL, run by DuckDB on the same files.

Runs on the 0.01 scale tables and on the small copy with nulls, repeated rows
and repeated keys. Rankings are compared in order; everything else as a bag.
"""

import pytest

from agora.operators import activity, graph, lookups, metrics, quality, rankings, reach, relations, saves, sessions
from agora.plans import queries as Q
from compare import assert_same, duck

CASES = [
    ("find_by_id", Q.find_by_id, lookups.FIND_BY_ID_SQL, False),
    ("find_by_column", Q.find_by_column, lookups.FIND_BY_COLUMN_SQL, False),
    ("users_by_name", Q.users_by_name, lookups.USERS_BY_NAME_SQL, False),
    ("questions_by_author", Q.questions_by_author, lookups.QUESTIONS_BY_AUTHOR_SQL, False),
    ("replies_by_question", Q.replies_by_question, lookups.REPLIES_BY_QUESTION_SQL, False),
    ("replies_by_user", Q.replies_by_user, lookups.REPLIES_BY_USER_SQL, False),
    ("user_authored_questions", Q.user_authored_questions, relations.USER_AUTHORED_QUESTIONS_SQL, False),
    ("user_authored_replies", Q.user_authored_replies, relations.USER_AUTHORED_REPLIES_SQL, False),
    ("question_author", Q.question_author, relations.QUESTION_AUTHOR_SQL, False),
    ("question_replies", Q.question_replies, relations.QUESTION_REPLIES_SQL, False),
    ("reply_author", Q.reply_author, relations.REPLY_AUTHOR_SQL, False),
    ("reply_question", Q.reply_question, relations.REPLY_QUESTION_SQL, False),
    ("reply_parent", Q.reply_parent, relations.REPLY_PARENT_SQL, False),
    ("reply_children", Q.reply_children, relations.REPLY_CHILDREN_SQL, False),
    ("reply_parent_mismatch", Q.reply_parent_mismatch, relations.REPLY_PARENT_MISMATCH_SQL, False),
    ("question_follower_users", Q.question_follower_users, relations.QUESTION_FOLLOWER_USERS_SQL, False),
    ("user_followed_questions", Q.user_followed_questions, relations.USER_FOLLOWED_QUESTIONS_SQL, False),
    ("question_likers", Q.question_likers, relations.QUESTION_LIKERS_SQL, False),
    ("user_liked_questions", Q.user_liked_questions, relations.USER_LIKED_QUESTIONS_SQL, False),
    ("self_likes", Q.self_likes, relations.SELF_LIKES_SQL, False),
    ("question_like_counts", Q.question_like_counts, metrics.QUESTION_LIKE_COUNTS_SQL, False),
    ("question_follow_counts", Q.question_follow_counts, metrics.QUESTION_FOLLOW_COUNTS_SQL, False),
    ("user_average_karma", Q.user_average_karma, metrics.USER_AVERAGE_KARMA_SQL, False),
    ("author_likes_received", Q.author_likes_received, metrics.AUTHOR_LIKES_RECEIVED_SQL, False),
    ("top_question_per_author", Q.top_question_per_author, metrics.TOP_QUESTION_PER_AUTHOR_SQL, False),
    ("question_summary", Q.question_summary, metrics.QUESTION_SUMMARY_SQL, False),
    ("user_activity_summary", Q.user_activity_summary, metrics.USER_ACTIVITY_SUMMARY_SQL, False),
    ("repeated_likes", Q.repeated_likes, metrics.REPEATED_LIKES_SQL, False),
    ("repeated_follows", Q.repeated_follows, metrics.REPEATED_FOLLOWS_SQL, False),
    ("unanswered_questions", Q.unanswered_questions, metrics.UNANSWERED_QUESTIONS_SQL, False),
    ("inactive_users", Q.inactive_users, metrics.INACTIVE_USERS_SQL, False),
    ("most_liked_questions", Q.most_liked_questions, rankings.MOST_LIKED_QUESTIONS_SQL, True),
    ("most_followed_questions", Q.most_followed_questions, rankings.MOST_FOLLOWED_QUESTIONS_SQL, True),
    ("most_replied_questions", Q.most_replied_questions, rankings.MOST_REPLIED_QUESTIONS_SQL, True),
    ("most_active_repliers", Q.most_active_repliers, rankings.MOST_ACTIVE_REPLIERS_SQL, True),
    ("top_authors_by_likes", Q.top_authors_by_likes, rankings.TOP_AUTHORS_BY_LIKES_SQL, True),
    ("trending_questions", Q.trending_questions, rankings.TRENDING_QUESTIONS_SQL, True),
    ("approx_most_liked_questions", Q.approx_most_liked_questions, rankings.APPROX_MOST_LIKED_QUESTIONS_SQL, True),
    ("check_primary_keys", Q.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL, False),
    ("check_not_null", Q.check_not_null, quality.CHECK_NOT_NULL_SQL, False),
    ("check_foreign_keys", Q.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL, False),
    ("check_lengths", Q.check_lengths, quality.CHECK_LENGTHS_SQL, False),
    ("orphan_rows", Q.orphan_rows, quality.ORPHAN_ROWS_SQL, False),
    ("name_text_issues", Q.name_text_issues, quality.NAME_TEXT_ISSUES_SQL, False),
    ("check_save_batches", Q.check_save_batches, quality.CHECK_SAVE_BATCHES_SQL, False),
    ("daily_like_counts", Q.daily_like_counts, activity.DAILY_LIKE_COUNTS_SQL, False),
    ("monthly_forum_activity", Q.monthly_forum_activity, activity.MONTHLY_FORUM_ACTIVITY_SQL, False),
    ("monthly_user_retention", Q.monthly_user_retention, activity.MONTHLY_USER_RETENTION_SQL, False),
    ("question_first_reply", Q.question_first_reply, activity.QUESTION_FIRST_REPLY_SQL, False),
    ("like_count_percentiles", Q.like_count_percentiles, activity.LIKE_COUNT_PERCENTILES_SQL, False),
    ("users_all", Q.users_all, lookups.USERS_ALL_SQL, False),
    ("questions_all", Q.questions_all, lookups.QUESTIONS_ALL_SQL, False),
    ("follows_all", Q.follows_all, lookups.FOLLOWS_ALL_SQL, False),
    ("replies_all", Q.replies_all, lookups.REPLIES_ALL_SQL, False),
    ("likes_all", Q.likes_all, lookups.LIKES_ALL_SQL, False),
    ("user_sessions", Q.user_sessions, sessions.USER_SESSIONS_SQL, False),
    ("question_reach_by_period", Q.question_reach_by_period, reach.QUESTION_REACH_BY_PERIOD_SQL, False),
    ("like_bursts", Q.like_bursts, activity.LIKE_BURSTS_SQL, False),
    ("liker_triangles", Q.liker_triangles, graph.LIKER_TRIANGLES_SQL, False),
    ("reply_question_revisions", Q.reply_question_revisions, saves.REPLY_QUESTION_REVISIONS_SQL, False),
    ("question_follower_likes", Q.question_follower_likes, metrics.QUESTION_FOLLOWER_LIKES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_scale(spark, sf001, name, job, sql, ordered):
    assert_same(job(spark, sf001), duck(sf001), sql, ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, ordered)
