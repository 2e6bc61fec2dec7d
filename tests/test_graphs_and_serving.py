"""Serving tables, feeds, co-liked pairs, author rank, name groups, incremental counts."""

import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from agora.functions.components import components
from agora.functions.rank_parts import packed_edges, passed_on
from agora.functions.text import fold_name
from agora.operators import graph, incremental, serving
from agora.plans import queries as Q
from agora.plans import refresh as R
from agora.sources.storage import checkpoint
from agora.sources.tables import Forum
from compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_question_pages_written_and_equal_sql(spark, data_dir, tmp_path, which):
    path = os.path.join(data_dir, which)
    out = R.question_pages(spark, path, str(tmp_path))
    assert os.path.isdir(tmp_path / "question_pages.parquet")
    assert_same(out, duck(path), serving.QUESTION_PAGES_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_user_reply_feed_equals_brute_force_sql(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    assert_same(Q.user_reply_feed(spark, path), duck(path), serving.USER_REPLY_FEED_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_co_liked_questions_equal_all_pairs_sql(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    assert_same(Q.co_liked_questions(spark, path), duck(path), graph.CO_LIKED_QUESTIONS_SQL, ordered=True)


def test_co_liked_pruning_with_a_tiny_probe(spark, sf001):
    forum = Forum.read(spark, sf001)
    for probe in (3, 20):
        got = graph.co_liked_questions(forum, 100, probe)
        assert_same(got, duck(sf001), graph.CO_LIKED_QUESTIONS_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_author_pairs_by_common_followers_equal_all_pairs_sql(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    assert_same(Q.follower_overlap_authors(spark, path), duck(path), graph.FOLLOWER_OVERLAP_AUTHORS_SQL, ordered=True)


def test_reciprocal_likers_and_their_rings(spark, sf001):
    forum = Forum.read(spark, sf001)
    author = {q["id"]: q["author_id"] for q in forum.questions.collect()}
    given = Counter()
    for _, user, question in {(r["id"], r["user_id"], r["question_id"]) for r in forum.likes.collect()}:
        if question in author and author[question] != user:
            given[user, author[question]] += 1
    pairs = {(a, b): (n, given[b, a]) for (a, b), n in given.items() if a < b and (b, a) in given}
    ring = {u: u for pair in pairs for u in pair}
    for _ in ring:
        before = dict(ring)
        for a, b in pairs:
            ring[a] = ring[b] = min(ring[a], ring[b])
        if ring == before:
            break
    want = sorted((a, b, *n, ring[a]) for (a, b), n in pairs.items())
    assert want and sorted(tuple(r) for r in Q.reciprocal_likers(spark, sf001).collect()) == want


def test_graph_jobs_leave_nothing_cached(spark, sf001):
    spark.catalog.clearCache()
    Q.author_like_rank(spark, sf001).count()
    Q.co_liked_questions(spark, sf001).count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_feed_spreads_a_hot_question_over_tasks(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = serving.user_reply_feed(Forum.read(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"Exchange hashpartitioning\(question_id#\d+L, __salt#\d+L", plan)


def test_rank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 2.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError):
        graph.page_rank(edges, max_iter=2)


def _exact_page_rank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n
    a = np.eye(n) - damping * m
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return {v: r[idx[v]] for v in nodes}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_author_like_rank_is_the_fixed_point(spark, data_dir, which):
    forum = Forum.read(spark, os.path.join(data_dir, which))
    edges = [(r["src"], r["dst"], r["w"]) for r in graph.like_graph(forum).collect()]
    want = _exact_page_rank(edges)
    got = {r["user_id"]: r["rank"] for r in graph.author_like_rank(forum).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


def test_page_rank_on_built_graph_with_dangling_nodes(spark):
    # Made-up edges: 1->2 (weight 2), 1->3, 2->3, 4->1; node 3 has no out edges.
    edges = [(1, 2, 2.0), (1, 3, 1.0), (2, 3, 1.0), (4, 1, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w double")
    got = {r["user_id"]: r["rank"] for r in graph.page_rank(df).collect()}
    want = _exact_page_rank(edges)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_rank_sends_one_number_for_each_node_and_part():
    # Made-up edges of part 0: ten users like the same two authors, and each likes one more of part 1.
    edges = [(0, s, d, 1.0, t) for s in range(10) for d, t in ((100, 0), (101, 1), (200 + s, 1))]
    table = pa.table([list(c) for c in zip(*edges)], names=["part", "src", "dst", "w", "target"])
    packed = packed_edges(table)
    sent = [r for r in passed_on(packed, None, 0.85, 0.0).to_pylist() if r["sent"]]
    assert {r["part"]: len(r["sent"]) for r in sent} == {0: 1, 1: 11}
    told = {r["part"]: r["ids"] for r in packed.to_pylist() if r["slots"] is None}
    got = {node: x for r in sent for node, x in zip(told[r["part"]], r["sent"])}
    assert got == pytest.approx({100: 10 / 3, 101: 10 / 3} | {200 + s: 1 / 3 for s in range(10)})


def test_page_rank_in_many_parts_with_repeated_edges(spark, monkeypatch):
    # Made-up edges, some twice; user 0 is liked by all, and a tenth of the nodes like nobody.
    draw = random.Random(5)
    edges = [(s, d, float(draw.randint(1, 3))) for s in range(180) for d in (0, *draw.choices(range(200), k=4)) if s != d]
    edges += edges[:50]
    monkeypatch.setattr(graph, "EDGES_A_PART", 40)
    got = {r["user_id"]: r["rank"] for r in graph.page_rank(spark.createDataFrame(edges, "src long, dst long, w double")).collect()}
    assert got == pytest.approx(_exact_page_rank(edges), rel=1e-6)


def test_rank_moves_only_sent_numbers_between_parts(spark, sf001, monkeypatch):
    # What an iteration exchanges: rows for parts, not for edges.
    seen = []
    monkeypatch.setattr(graph, "checkpoint", lambda df: seen.append(df.count()) or checkpoint(df))
    graph.author_like_rank(Forum.read(spark, sf001))
    parts = spark.sparkContext.defaultParallelism
    assert seen and max(seen) <= parts * (parts + 1)


def test_rank_of_no_likes_is_empty(spark):
    assert graph.page_rank(spark.createDataFrame([], "src long, dst long, w double")).collect() == []


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_similar_name_users_equal_brute_force(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    users = spark.read.parquet(f"{path}/users.parquet").collect()
    groups = {}
    for u in users:
        groups.setdefault((fold_name(u["fname"]), fold_name(u["lname"])), []).append(u["id"])
    want = {i: min(ids) for ids in groups.values() if len(ids) >= 2 for i in ids}
    got = {r["user_id"]: r["group_id"] for r in Q.similar_name_users(spark, path).collect()}
    assert got == want


def test_name_folding_laws():
    # Made-up names: composed vs decomposed accent, case, outer spaces.
    assert fold_name(" Zoë ") == fold_name(unicodedata.normalize("NFD", "zOË"))
    assert fold_name("Straße") == fold_name("STRASSE")
    assert fold_name("Ann Lee") != fold_name("AnnLee")
    assert fold_name("O'Neil") != fold_name("ONeil")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_incremental_like_counts_equal_recount_and_are_idempotent(spark, data_dir, tmp_path, which):
    path = os.path.join(data_dir, which)
    table = str(tmp_path / "counts")
    out = R.incremental_like_counts(spark, path, table)
    sql = "SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1"
    assert_same(out, duck(path), sql)
    likes = spark.read.parquet(f"{path}/question_likes.parquet")
    _, increment = incremental.split_at(likes, "2025-07-01")
    incremental.merge_likes(spark, table, increment, 2)
    assert_same(incremental.read_counts(spark, table), duck(path), sql)


def test_feed_skips_own_replies_beyond_the_first_bucket(spark):
    # Built rows: user 1 wrote 45 of question 1's 70 replies, including most
    # of the newest; user 2 follows later than user 1; user 3 follows twice.
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    replies = []
    for i in range(70):
        author = 1 if (i % 3 != 0 or i > 60) else 4
        replies.append((i + 1, "b", None, 1, author, t0 + dt.timedelta(minutes=i)))
    follows = [(1, 1, 1, t0), (2, 1, 2, t0 + dt.timedelta(minutes=30)),
               (3, 1, 3, t0 + dt.timedelta(minutes=10)), (4, 1, 3, t0)]
    forum = Forum.of(
        spark,
        replies=spark.createDataFrame(
            replies, "id bigint, body string, parent_id bigint, question_id bigint, user_id bigint, created_at timestamp"),
        question_followers=spark.createDataFrame(
            follows, "id bigint, question_id bigint, user_id bigint, created_at timestamp"),
    )
    got = {(r["user_id"], r["position"]): r["reply_id"] for r in serving.user_reply_feed(forum).collect()}
    want = {}
    for u in (1, 2, 3):
        start = min(t for _, q, uu, t in follows if uu == u)
        feed = sorted(
            (r for r in replies if r[5] > start and r[4] != u), key=lambda r: (r[5], r[0]), reverse=True
        )[:20]
        for pos, r in enumerate(feed, 1):
            want[(u, pos)] = r[0]
    assert got == want


def test_components_of_paths_rings_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100)] + [(900, 200 + k) for k in range(30)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in (100, 101, 102)} | {k: 200 for k in [900, *range(200, 230)]}
