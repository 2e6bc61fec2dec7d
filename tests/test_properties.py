"""Laws between operators, checked on small random forums.

Each generated forum is made up for the test: random reply trees with
copies, missing parents and loops, and random likes with repeats.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agora.operators import metrics, rankings, relations, threads
from agora.sources.tables import Forum

T0 = dt.datetime(2025, 1, 1)
REPLY_SCHEMA = "id bigint, body string, parent_id bigint, question_id bigint, user_id bigint, created_at timestamp"
LIKE_SCHEMA = "id bigint, user_id bigint, question_id bigint, created_at timestamp"

parents = st.lists(st.one_of(st.none(), st.integers(1, 30)), min_size=1, max_size=25)
likes = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 8)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _forum(spark, parent_ids, like_pairs, copies=2):
    replies = [(i + 1, "b", p, 1 + i % 3, 1 + i % 4, T0) for i, p in enumerate(parent_ids)]
    replies += replies[:copies]
    like_rows = [(i + 1, u, q, T0) for i, (u, q) in enumerate(like_pairs)]
    like_rows += like_rows[:copies]
    return Forum.of(
        spark,
        replies=spark.createDataFrame(replies, REPLY_SCHEMA),
        question_likes=spark.createDataFrame(like_rows, LIKE_SCHEMA),
        users=spark.createDataFrame([(u, "n", "m") for u in range(1, 7)], "id bigint, fname string, lname string"),
        questions=spark.createDataFrame(
            [(q, "t", "b", 1, T0) for q in range(1, 8)],
            "id bigint, title string, body string, author_id bigint, created_at timestamp",
        ),
    )


def _walk(parent_of, x):
    """Brute force: ancestors of x with distances, and (root, depth) or (None, None)."""
    out, cur, d = {}, x, 0
    while True:
        p = parent_of[cur]
        if p is None:
            return out, (cur, d)
        if p not in parent_of or p in out:
            return out, (None, None)
        d += 1
        out[p] = d
        cur = p


@SETTINGS
@given(parent_ids=parents)
def test_threads_agree_with_brute_force(spark, parent_ids):
    forum = _forum(spark, parent_ids, [])
    parent_of = {i + 1: p for i, p in enumerate(parent_ids)}
    anc = {}
    for r in threads.reply_ancestors(forum).collect():
        anc.setdefault(r["reply_id"], {})[r["ancestor_id"]] = r["distance"]
    roots = {r["reply_id"]: (r["root_id"], r["depth"]) for r in threads.reply_thread_roots(forum).collect()}
    for x in parent_of:
        want_anc, want_root = _walk(parent_of, x)
        assert anc.get(x, {}) == want_anc
        assert roots[x] == want_root
    sizes = {r["reply_id"]: r["num_descendants"] for r in threads.reply_subtree_sizes(forum).collect()}
    for x in parent_of:
        below = sum(1 for y, a in anc.items() if x in a and y != x)
        assert sizes[x] == below


@SETTINGS
@given(parent_ids=parents)
def test_parent_and_children_are_inverse(spark, parent_ids):
    forum = _forum(spark, parent_ids, [])
    up = {(r["parent_id"], r["reply_id"]) for r in relations.reply_parent(forum).collect()}
    down = {(r["reply_id"], r["child_id"]) for r in relations.reply_children(forum).collect()}
    assert up == down


@SETTINGS
@given(like_pairs=likes)
def test_karma_bounds_and_ranking_prefixes(spark, like_pairs):
    forum = _forum(spark, [None], like_pairs)
    for r in metrics.user_average_karma(forum).collect():
        assert r["average_karma"] is None or r["average_karma"] >= 1.0
    previous = []
    for k in range(0, 5):
        now = [r["question_id"] for r in rankings.most_liked_questions(forum, k).collect()]
        assert now[: len(previous)] == previous
        previous = now
