"""Hot keys: results stay right when adaptive execution splits skewed joins.

The forum here is built for the test: a third of the likes go to question 7,
most of them by user 3, with copies of the hottest rows. Skew-join thresholds
are lowered and broadcasts are off for the duration of the test, so the hot
keys go through shuffled joins.
"""

import datetime as dt
import random

import pytest

from agora.plans import queries as Q
from compare import assert_same, duck
from agora.operators import activity, graph, metrics, rankings, relations

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rng = random.Random(7)
    t0 = dt.datetime(2025, 1, 1)
    folder = tmp_path_factory.mktemp("skewed")
    users = [(u, f"f{u % 50}", f"l{u}") for u in range(1, 401)]
    questions = [(q, f"title {q}", "body", rng.randint(1, 400), t0) for q in range(1, 301)]
    likes = []
    for i in range(1, 9001):
        if i % 3 == 0:
            q, u = 7, 3 if rng.random() < 0.8 else rng.randint(1, 420)
        else:
            q, u = rng.randint(1, 320), rng.randint(1, 420)
        likes.append((i, u, q, t0 + dt.timedelta(minutes=i)))
    likes += [r for r in likes if r[2] == 7][:500]
    replies = [(r, "text", None, 7 if r % 2 else rng.randint(1, 300), rng.randint(1, 400), t0) for r in range(1, 2001)]
    follows = [(f, 7 if f % 3 else rng.randint(1, 300), rng.randint(1, 400), t0) for f in range(1, 3001)]
    tables = {
        "users": (users, "id bigint, fname string, lname string"),
        "questions": (questions, "id bigint, title string, body string, author_id bigint, created_at timestamp"),
        "question_likes": (likes, "id bigint, user_id bigint, question_id bigint, created_at timestamp"),
        "replies": (replies, "id bigint, body string, parent_id bigint, question_id bigint, user_id bigint, created_at timestamp"),
        "question_followers": (follows, "id bigint, question_id bigint, user_id bigint, created_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(8).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    (Q.question_likers, relations.QUESTION_LIKERS_SQL, False),
    (Q.user_liked_questions, relations.USER_LIKED_QUESTIONS_SQL, False),
    (Q.self_likes, relations.SELF_LIKES_SQL, False),
    (Q.question_like_counts, metrics.QUESTION_LIKE_COUNTS_SQL, False),
    (Q.user_average_karma, metrics.USER_AVERAGE_KARMA_SQL, False),
    (Q.question_summary, metrics.QUESTION_SUMMARY_SQL, False),
    (Q.most_liked_questions, rankings.MOST_LIKED_QUESTIONS_SQL, True),
    (Q.top_authors_by_likes, rankings.TOP_AUTHORS_BY_LIKES_SQL, True),
    (Q.question_replies, relations.QUESTION_REPLIES_SQL, False),
    (Q.user_followed_questions, relations.USER_FOLLOWED_QUESTIONS_SQL, False),
    (Q.like_bursts, activity.LIKE_BURSTS_SQL, False),
    (Q.liker_triangles, graph.LIKER_TRIANGLES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_give_right_answers(spark, skewed_dir, skew_settings, job, sql, ordered):
    assert_same(job(spark, skewed_dir), duck(skewed_dir), sql, ordered)

