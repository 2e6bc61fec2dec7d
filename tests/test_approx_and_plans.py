"""Approximate queries stay within their bounds; plans keep their intended shape."""

import os

import pytest

from agora.plans import queries as Q
from compare import duck


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_approx_distinct_likers_within_bounds(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    exact = dict(duck(path).sql(
        "SELECT question_id, COUNT(DISTINCT user_id) FROM question_likes GROUP BY 1").fetchall())
    got = {r["question_id"]: r["num_likers"] for r in Q.approx_distinct_likers(spark, path).collect()}
    assert set(got) == set(exact)
    for q, n in exact.items():
        assert abs(got[q] - n) <= (1 if n < 20 else 0.05 * n), (q, n, got[q])


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_approx_daily_active_users_within_bounds(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    exact = dict(duck(path).sql("""
        SELECT CAST(created_at AS DATE), COUNT(DISTINCT user_id) FROM (
          SELECT user_id, created_at FROM question_likes UNION ALL
          SELECT user_id, created_at FROM question_followers UNION ALL
          SELECT user_id, created_at FROM replies) WHERE created_at IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["day"]: r["active_users"] for r in Q.approx_daily_active_users(spark, path).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_like_percentiles_within_rank_bounds(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    values = sorted(v for (v,) in duck(path).sql("""
        WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS n FROM question_likes GROUP BY 1)
        SELECT COALESCE(c.n, 0) FROM questions q LEFT JOIN c ON c.question_id = q.id""").fetchall())
    total = len(values)
    row = Q.approx_like_percentiles(spark, path).first()
    assert row["max_likes"] == values[-1]
    for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
        target = -(-p * total // 100)
        v = row[name]
        lo = sum(1 for x in values if x < v) + 1
        hi = sum(1 for x in values if x <= v)
        slack = total / 100
        assert lo - slack <= target <= hi + slack, (name, v, target, lo, hi)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_are_one_lazy_plan(spark, sf001):
    from pyspark.sql import functions as F

    from agora.operators import rankings
    from agora.sources.tables import Forum

    forum = Forum.read(spark, sf001)
    counts = forum.distinct("question_likes").groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    top = rankings._top_existing(counts, "question_id", "num_likes", forum.questions, 10)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().sparkPlan().toString()
    for job in (Q.most_liked_questions, Q.most_followed_questions, Q.top_authors_by_likes):
        plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "TakeOrderedAndProject" in plan and "LocalTableScan" not in plan


def test_key_lookups_reach_the_scan(spark, sf001):
    df = Q.questions_by_author(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(author_id" in plan or "PushedFilters: [IsNotNull(author_id), In(author_id" in plan


def test_counts_read_only_needed_columns(spark, sf001):
    plan = Q.question_like_counts(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<id:bigint,user_id:bigint,question_id:bigint>" in plan
    assert "created_at" not in plan


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_monthly_reply_times_within_rank_bounds(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    rows = duck(path).sql("""
        WITH f AS (SELECT question_id, MIN(created_at) AS t FROM replies GROUP BY 1)
        SELECT CAST(date_trunc('month', q.created_at) AS DATE) AS m,
               CAST(floor((epoch_us(f.t) - epoch_us(q.created_at)) / 1000000.0) AS BIGINT) AS s
        FROM questions q LEFT JOIN f ON f.question_id = q.id WHERE q.created_at IS NOT NULL""").fetchall()
    by_month = {}
    for m, s in rows:
        by_month.setdefault(m, []).append(s)
    got = {r["month"]: r for r in Q.monthly_reply_times(spark, path).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        answered = sorted(v for v in values if v is not None)
        r = got[m]
        assert r["questions"] == len(values) and r["answered"] == len(answered)
        for col, p in (("p50_seconds", 0.5), ("p90_seconds", 0.9)):
            if not answered:
                assert r[col] is None
                continue
            v = r[col]
            lo = sum(1 for x in answered if x < v) + 1
            hi = sum(1 for x in answered if x <= v)
            target = max(1, -(-int(p * 100) * len(answered) // 100))
            slack = max(1, len(answered) / 1000)
            assert lo - slack <= target <= hi + slack, (m, col, v, target, lo, hi)
