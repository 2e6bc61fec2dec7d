"""Reply-thread graph operators against recursive reference SQL and built rows."""

import os

import pytest

from agora.operators import threads
from agora.plans import queries as Q
from agora.sources.tables import Forum
from compare import assert_same, duck

CASES = [
    ("reply_thread_roots", Q.reply_thread_roots, threads.REPLY_THREAD_ROOTS_SQL),
    ("reply_ancestors", Q.reply_ancestors, threads.REPLY_ANCESTORS_SQL),
    ("reply_subtree_sizes", Q.reply_subtree_sizes, threads.REPLY_SUBTREE_SIZES_SQL),
    ("question_thread_stats", Q.question_thread_stats, threads.QUESTION_THREAD_STATS_SQL),
    ("reply_thread_widths", Q.reply_thread_widths, threads.REPLY_THREAD_WIDTHS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_threads_match_sql(spark, data_dir, name, job, sql, which):
    path = os.path.join(data_dir, which)
    assert_same(job(spark, path), duck(path), sql)


def _forum(spark, rows):
    schema = "id bigint, body string, parent_id bigint, question_id bigint, user_id bigint, created_at timestamp"
    replies = spark.createDataFrame([(i, "b", p, 1, 1, None) for i, p in rows], schema)
    return Forum.of(spark, replies=replies)


def test_loops_chains_and_missing_parents(spark):
    # Built threads: 1 <- 2 <- 3 (chain), 4 -> 99 (missing), 5 <-> 6 (loop),
    # 7 -> 5 (runs into the loop), 8 itself its own parent, copy of row 3.
    rows = [(1, None), (2, 1), (3, 2), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5), (8, 8)]
    forum = _forum(spark, rows)
    roots = {r["reply_id"]: (r["root_id"], r["depth"]) for r in threads.reply_thread_roots(forum).collect()}
    assert roots == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (None, None), 5: (None, None),
        6: (None, None), 7: (None, None), 8: (None, None),
    }
    anc = {(r["reply_id"], r["ancestor_id"]): r["distance"] for r in threads.reply_ancestors(forum).collect()}
    assert anc == {
        (2, 1): 1, (3, 2): 1, (3, 1): 2,
        (5, 6): 1, (5, 5): 2, (6, 5): 1, (6, 6): 2,
        (7, 5): 1, (7, 6): 2, (8, 8): 1,
    }
    sizes = {r["reply_id"]: (r["num_descendants"], r["max_depth_below"])
             for r in threads.reply_subtree_sizes(forum).collect()}
    assert sizes[1] == (2, 2) and sizes[3] == (0, 0) and sizes[4] == (0, 0)
    assert sizes[5] == (2, 1) and sizes[6] == (2, 2) and sizes[8] == (0, 0)


def test_deep_chain_uses_few_rounds(spark):
    # A built 300-deep chain checks depths beyond many doubling rounds.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 301)]
    forum = _forum(spark, rows)
    roots = {r["reply_id"]: r["depth"] for r in threads.reply_thread_roots(forum).collect()}
    assert roots[300] == 299 and roots[1] == 0
    anc = threads.reply_ancestors(forum)
    assert anc.count() == 299 * 300 // 2
