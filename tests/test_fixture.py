"""A small workshop forum, made up for these tests, with answers worked out by hand.

Question 21 is liked most, three times by one user; 20 has a branching thread and the
most followers; 23 has no likes. Some rows point at a user, question or reply that
does not exist.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.operators import lookups, metrics, quality, rankings, relations, saves, writes
from agora.sources.tables import Forum

T0 = dt.datetime(2025, 1, 1)

USERS = [(10, "Mia", "Frost"), (11, "Odo", "Park"), (12, "Lea", "Brook"), (13, "Tom", "Frost"), (14, "Lea", "O'Hara")]
QUESTIONS = [
    (20, "Sharpen a plane", "Which stone?", 12),
    (21, "Prune roses", "When?", 12),
    (22, "Fix a tap", "It drips.", 10),
    (23, "Fly a kite", "No wind here.", 13),
]
# id, question, user
FOLLOWS = [(1, 20, 10), (2, 20, 11), (3, 20, 13), (4, 20, 14), (5, 22, 11), (6, 22, 12), (7, 22, 11), (8, 23, 12)]
# id, body, parent, question, user
REPLIES = [
    (30, "A fine one.", None, 20, 10),
    (31, "How fine?", 30, 20, 12),
    (32, "It's wet first.", 30, 20, 11),
    (33, "Oil works too.", 32, 20, 10),
    (34, "New washer.", None, 22, 13),
    (35, "Gone.", 77, 22, 11),
]
# id, user, question
LIKES = [(40, 10, 20), (41, 10, 21), (42, 11, 21), (43, 11, 21), (44, 11, 21), (45, 13, 22), (46, 14, 21), (47, 14, 20)]
LIKES += [(48, 99, 21), (49, 12, 88), (50, 12, 88)]
SAVES = "save_id bigint, id bigint, fname string, lname string, saved_at timestamp"
QUESTION_SAVES = (
    "save_id bigint, id bigint, title string, body string, author_id bigint, author_fname string, saved_at timestamp"
)


def build(spark):
    return Forum.of(
        spark,
        users=spark.createDataFrame(USERS, "id bigint, fname string, lname string"),
        questions=spark.createDataFrame(
            [(i, t, b, a, T0) for i, t, b, a in QUESTIONS],
            "id bigint, title string, body string, author_id bigint, created_at timestamp",
        ),
        question_followers=spark.createDataFrame(
            [(*row, T0) for row in FOLLOWS],
            "id bigint, question_id bigint, user_id bigint, created_at timestamp",
        ),
        replies=spark.createDataFrame(
            [(*row, T0) for row in REPLIES],
            "id bigint, body string, parent_id bigint, question_id bigint, user_id bigint, created_at timestamp",
        ),
        question_likes=spark.createDataFrame(
            [(*row, T0) for row in LIKES],
            "id bigint, user_id bigint, question_id bigint, created_at timestamp",
        ),
    )


def grouped(df, key, value):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(r[value])
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def forum(spark):
    return build(spark)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_lookups(spark, forum):
    assert ids(lookups.users_by_name(forum, "Lea", "O'Hara")) == [14]
    assert grouped(lookups.questions_by_author(forum, [10, 12, 12, 99]), "author_id", "id") == {10: [22], 12: [20, 21]}
    assert grouped(lookups.replies_by_user(forum, [10, 11]), "user_id", "id") == {10: [30, 33], 11: [32, 35]}
    assert ids(lookups.replies_by_question(forum, [22, None])) == [34, 35]
    assert ids(lookups.questions_by_author(forum, None)) == [20, 21, 22, 23]
    assert ids(lookups.questions_by_author(forum, 13)) == [23]
    keys = spark.createDataFrame([(20,), (20,), (23,)], "k bigint")
    assert ids(lookups.find_by_id(forum, keys)) == [20, 23]
    assert ids(lookups.find_by_id(forum, [])) == []
    assert ids(lookups.find_by_column(forum, "replies", "parent_id", "30")) == [31, 32]
    assert ids(lookups.find_by_column(forum, "replies", "parent_id", None)) == []
    assert ids(lookups.find_by_column(forum, "replies", "parent_id", "abc")) == []
    with pytest.raises(ValueError):
        lookups.find_by_column(forum, "replies", "no_such_column", "1")


def test_relationships(forum):
    assert pairs(relations.question_author(forum), "question_id", "user_id") == {20: 12, 21: 12, 22: 10, 23: 13}
    assert pairs(relations.reply_author(forum), "reply_id", "user_id") == {30: 10, 31: 12, 32: 11, 33: 10, 34: 13, 35: 11}
    assert pairs(relations.reply_parent(forum), "reply_id", "parent_id") == {31: 30, 32: 30, 33: 32}
    children = grouped(relations.reply_children(forum), "reply_id", "child_id")
    assert children[30] == [31, 32] and children[32] == [33]
    followers = grouped(relations.question_follower_users(forum), "question_id", "user_id")
    assert followers == {20: [10, 11, 13, 14], 22: [11, 11, 12], 23: [12]}
    likers = grouped(relations.question_likers(forum), "question_id", "user_id")
    assert likers == {20: [10, 14], 21: [10, 11, 11, 11, 14], 22: [13], 88: [12, 12]}
    liked = grouped(relations.user_liked_questions(forum), "user_id", "question_id")
    assert liked == {10: [20, 21], 11: [21, 21, 21], 13: [22], 14: [20, 21], 99: [21]}


def test_counts_and_rankings(forum):
    assert pairs(metrics.question_like_counts(forum), "question_id", "num_likes") == {20: 2, 21: 5, 22: 1, 23: 0}
    karma = pairs(metrics.user_average_karma(forum), "user_id", "average_karma")
    assert karma == {10: 1.0, 11: 3.0, 12: 2.0, 13: 1.0, 14: 1.0}
    followed = [(r["question_id"], r["num_follows"]) for r in rankings.most_followed_questions(forum, 9).collect()]
    assert followed == [(20, 4), (22, 3), (23, 1)]
    for n in range(5):
        liked = [(r["question_id"], r["num_likes"]) for r in rankings.most_liked_questions(forum, n).collect()]
        assert liked == [(21, 6), (20, 2), (22, 1)][:n]
    with pytest.raises(ValueError):
        rankings.most_liked_questions(forum, -1)


def test_audits_count_what_points_nowhere(forum):
    for audit in (quality.check_primary_keys, quality.check_not_null, quality.check_lengths):
        assert all(r["violations"] == 0 for r in audit(forum).collect())
    found = {(r["table_name"], r["column_name"]): r["violations"] for r in quality.check_foreign_keys(forum).collect()}
    bad = {k: v for k, v in found.items() if v}
    assert bad == {("question_likes", "question_id"): 2, ("question_likes", "user_id"): 1, ("replies", "parent_id"): 1}


def test_user_saves(spark, forum):
    batch = spark.createDataFrame([(T0, 1, "Dee", "Moss")], "saved_at timestamp, save_id bigint, fname string, lname string")
    after = writes.insert_rows(forum.users, batch, ["saved_at", "save_id"])
    assert pairs(after, "id", "fname")[15] == "Dee"
    later = T0 + dt.timedelta(hours=1)
    edits = [(5, 11, "Late", "X", later), (9, 11, "Early", "Y", T0), (1, 99, "X", "Y", T0), (2, None, "Eve", None, T0)]
    batch = spark.createDataFrame(edits, SAVES)
    assert pairs(saves.apply_user_saves(forum.users, batch), "id", "fname") == {
        10: "Mia", 11: "Late", 12: "Lea", 13: "Tom", 14: "Lea"}
    assert pairs(saves.user_save_rejections(batch), "save_id", "reason") == {2: "lname_null"}


def test_question_saves_find_the_first_author_of_a_name(spark, forum):
    rows = [(1, None, "t", "b", None, "Lea", T0), (2, None, "t", "b", None, "Nobody", T0)]
    batch = spark.createDataFrame(rows, QUESTION_SAVES)
    after = saves.apply_question_saves(forum.questions, batch, forum.users)
    assert after.count() == 5
    new = after.where(F.col("id") == 24).first()
    assert new["author_id"] == 12 and new["created_at"] == T0
    assert pairs(saves.question_save_rejections(batch, forum.users), "save_id", "reason") == {2: "author_unresolved"}
