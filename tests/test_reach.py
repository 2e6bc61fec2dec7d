"""Reach of questions: followers are stored as plain pairs and counted once in every span."""

import datetime as dt

from agora.operators.reach import follower_sets, question_reach_by_period
from agora.sources.tables import Forum


def test_users_count_once_in_every_span(spark):
    # Made-up follows: some repeat, user ids lie far apart, question 4 has no time.
    months = [dt.datetime(2025, m, 5) for m in (1, 2, 4, 6)]
    asked = {1: months[0], 2: months[1], 3: months[1], 4: None, 5: months[2], 6: months[3]}
    pairs = [(1, 7), (1, 7), (2, 7), (3, 9_000_000_000), (2, 8), (4, 10), (5, 7), (5, 100_000), (3, 100_000)]
    questions = spark.createDataFrame(list(asked.items()), "id long, created_at timestamp_ntz")
    follows = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "id long, question_id long, user_id long")
    sets = follower_sets(Forum.of(spark, question_followers=follows))
    assert sorted(tuple(r) for r in sets.collect()) == sorted(set(pairs))
    want = set()
    for i, first in enumerate(months):
        for last in months[i:]:
            inside = {q for q, at in asked.items() if at and first <= at <= last}
            reached = {u for q, u in pairs if q in inside}
            want.add((first.date().replace(day=1), last.date().replace(day=1), len(inside), len(reached)))
    assert {tuple(r) for r in question_reach_by_period(questions, sets).collect()} == want
