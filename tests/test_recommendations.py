"""Recommendations: what must hold for every user, and what they find of later likes."""

import datetime as dt
import random
from agora.plans.models import LEARN_UNTIL, question_recommendations
from agora.sources.tables import Forum


def check(spark, forum_or_dir, out):
    forum = forum_or_dir if isinstance(forum_or_dir, Forum) else Forum.read(spark, forum_or_dir)
    got = question_recommendations(spark, forum, out).collect()
    questions = {r["id"] for r in forum.questions.collect()}
    until = LEARN_UNTIL.replace(tzinfo=None)
    liked = {}
    for r in forum.likes.collect():
        if r["question_id"] in questions and r["created_at"] and r["created_at"] < until:
            liked.setdefault(r["user_id"], set()).add(r["question_id"])
    known = set().union(*liked.values())
    own = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        own.setdefault(r["user_id"], []).append(r)
    assert set(own) == set(liked)
    for user, rows in own.items():
        places = {r["question_id"] for r in rows}
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(known - liked[user])) + 1))
        assert len(places) == len(rows) and places <= known - liked[user]
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    return own, spark.read.parquet(f"{out}/report").first()


def test_at_scale(spark, sf001, tmp_path):
    _, report = check(spark, sf001, str(tmp_path / "out"))
    assert report["liked_later"] > 0 and report["recommended"] >= report["most_liked"] / 4


def test_tastes_are_told_apart(spark, tmp_path):
    """Two groups of users like questions of their own; one user has liked nearly everything."""
    rng = random.Random(3)
    pairs = {(u, q) for u in range(120) for q in rng.sample(range(60), 20) for q in [q + 60 * (u % 2)]}
    pairs |= {(500, q) for q in range(113)}
    before, after = dt.datetime(2025, 1, 1), dt.datetime(2025, 8, 1)
    later = {(u, q + 60 * (u % 2)) for u in range(120) for q in rng.sample(range(60), 5)} - pairs
    rows = [(k, u, q, at) for k, (u, q, at) in enumerate([(*p, before) for p in sorted(pairs)] + [(*p, after) for p in sorted(later)])]
    likes = spark.createDataFrame(rows, "id long, user_id long, question_id long, created_at timestamp")
    questions = spark.createDataFrame([(q,) for q in range(120)], "id long")
    own, report = check(spark, Forum.of(spark, questions=questions, question_likes=likes), str(tmp_path / "out"))
    right = [r["question_id"] // 60 == u % 2 for u, rows in own.items() if u < 120 for r in rows]
    assert sum(right) / len(right) > 0.95
    assert report["recommended"] > 1.5 * report["most_liked"]


def test_no_likes(spark, tmp_path):
    likes = spark.createDataFrame([], "id long, user_id long, question_id long, created_at timestamp")
    forum = Forum.of(spark, questions=spark.createDataFrame([(1,)], "id long"), question_likes=likes)
    assert question_recommendations(spark, forum, str(tmp_path / "out")).count() == 0
