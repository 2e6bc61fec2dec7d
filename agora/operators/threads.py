"""Reply threads as a graph: roots, depths, ancestors, subtree sizes.

Replies point to their parent through ``parent_id``. Following those links is
done by repeated self-joins whose number of rounds grows with the logarithm
of the thread depth, not the depth:

- roots and depths by pointer jumping: every unsettled reply replaces its
  pointer by its pointer's pointer each round, so the distance covered
  doubles;
- ancestors by distance doubling: with all (reply, ancestor) pairs up to
  distance 2^k known, the pairs in (2^k, 2^(k+1)] are those of the reply's
  2^k-th ancestor, shifted by 2^k;
- subtree sizes by sums that double their reach in the same way.

Each round is checkpointed to shared storage, which keeps plans small and
lets a lost executor resume from the last round. Joins on a hot pointer (a
root with a million descendants) are split by adaptive execution.
Chains that reach a missing parent or a loop are reported, never followed
forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.storage import checkpoint
from agora.sources.tables import Forum


def _links(forum: Forum) -> DataFrame:
    """(id, parent_id) of every distinct reply."""
    return forum.distinct("replies").select("id", "parent_id")


def thread_roots(links: DataFrame) -> DataFrame:
    """reply_id, root_id, depth for every reply; NULLs when no root is reached."""
    return _settle(links).select("reply_id", "root_id", "depth")


def _settle(links: DataFrame) -> DataFrame:
    """reply_id, root_id, depth and status: 'root', 'broken' (missing parent) or 'loop'."""
    ids = links.select(F.col("id").alias("p_id"))
    known = links.join(ids, links["parent_id"] == ids["p_id"], "left").select(
        "id", "parent_id", F.col("p_id").isNotNull().alias("parent_known")
    )
    # status: 'root' (settled at a root), 'broken' (settled, no root), NULL (moving).
    state = known.select(
        F.col("id"),
        F.when(F.col("parent_id").isNull(), F.col("id"))
        .when(F.col("parent_known"), F.col("parent_id"))
        .alias("ptr"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent_id").isNull(), F.lit("root"))
        .when(~F.col("parent_known"), F.lit("broken"))
        .alias("status"),
    )
    state = checkpoint(state)
    total = state.count()
    settled = checkpoint(state.where(F.col("status").isNotNull()))
    active = checkpoint(state.where(F.col("status").isNull()))
    reach = 1
    while True:
        if active.isEmpty():
            break
        look = settled.unionByName(active).select(
            F.col("id").alias("l_id"),
            F.col("ptr").alias("l_ptr"),
            F.col("dist").alias("l_dist"),
            F.col("status").alias("l_status"),
        )
        stepped = active.join(look, active["ptr"] == look["l_id"]).select(
            "id",
            F.col("l_ptr").alias("ptr"),
            (F.col("dist") + F.col("l_dist")).alias("dist"),
            F.col("l_status").alias("status"),
        )
        stepped = checkpoint(stepped)
        newly = stepped.where(F.col("status").isNotNull())
        active = checkpoint(stepped.where(F.col("status").isNull()))
        reach *= 2
        # A chain that ends (at a root or a missing parent) settles at least
        # one more of its replies every round. So a round that settles
        # nothing, or covering more links than there are replies, means every
        # reply still moving is on a loop or runs into one.
        if newly.isEmpty() or reach >= max(total, 1):
            settled = checkpoint(
                settled.unionByName(newly).unionByName(active.withColumn("status", F.lit("loop")))
            )
            break
        settled = checkpoint(settled.unionByName(newly))
    ok = F.col("status") == "root"
    return settled.select(
        F.col("id").alias("reply_id"),
        F.when(ok, F.col("ptr")).cast("bigint").alias("root_id"),
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
        "status",
    )


def reply_thread_roots(forum: Forum) -> DataFrame:
    """For every reply, the root of its thread and its depth below it."""
    return thread_roots(_links(forum))


REPLY_THREAD_ROOTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id FROM replies),
walk(start, cur, parent, depth) AS (
  SELECT id, id, parent_id, 0 FROM r
  UNION ALL
  SELECT w.start, r.id, r.parent_id, w.depth + 1
  FROM walk w JOIN r ON r.id = w.parent
  WHERE w.depth < (SELECT COUNT(*) FROM r))
SELECT r.id AS reply_id, w.cur AS root_id, CAST(w.depth AS INTEGER) AS depth
FROM r LEFT JOIN walk w ON w.start = r.id AND w.parent IS NULL
"""


def ancestor_pairs(links: DataFrame) -> DataFrame:
    """reply_id, ancestor_id, distance (smallest) for every reachable ancestor.

    Each round's candidates are checked against the pairs already found, which
    only ever removes anything on loops. Because the distances covered double
    every round, the pairs re-read by those checks add up to a small multiple
    of the final output, whatever the number of rounds.
    """
    ids = links.select(F.col("id").alias("a"))
    first = links.join(ids, links["parent_id"] == ids["a"]).select(
        F.col("id").alias("x"), F.col("a"), F.lit(1).alias("d")
    )
    pairs = checkpoint(first)
    jump = checkpoint(first.select("x", F.col("a").alias("y")))
    step = 1
    while True:
        # Pairs at distances (step, 2*step]: the ancestors of x's step-th ancestor.
        near = pairs.select(F.col("x").alias("y2"), F.col("a").alias("z"), F.col("d").alias("dz"))
        new = jump.join(near, jump["y"] == near["y2"]).select(
            "x", F.col("z").alias("a"), (F.col("dz") + F.lit(step)).alias("d")
        )
        new = new.join(pairs.select("x", "a"), ["x", "a"], "left_anti").groupBy("x", "a").agg(F.min("d").alias("d"))
        new = checkpoint(new)
        if new.isEmpty():
            break
        pairs = checkpoint(pairs.unionByName(new))
        j2 = jump.select(F.col("x").alias("y"), F.col("y").alias("y_next"))
        jump = checkpoint(jump.join(j2, "y").select("x", F.col("y_next").alias("y")))
        step *= 2
    return pairs.select(
        F.col("x").alias("reply_id"), F.col("a").alias("ancestor_id"), F.col("d").cast("int").alias("distance")
    )


def reply_ancestors(forum: Forum) -> DataFrame:
    """Every (reply, ancestor) pair along parent links, with the distance."""
    return ancestor_pairs(_links(forum))


REPLY_ANCESTORS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id FROM replies),
walk(start, anc, d) AS (
  SELECT c.id, p.id, 1 FROM r c JOIN r p ON c.parent_id = p.id
  UNION ALL
  SELECT w.start, p.id, w.d + 1
  FROM walk w JOIN r a ON a.id = w.anc JOIN r p ON a.parent_id = p.id
  WHERE w.d < (SELECT COUNT(*) FROM r))
SELECT start AS reply_id, anc AS ancestor_id, CAST(MIN(d) AS INTEGER) AS distance
FROM walk GROUP BY 1, 2
"""


def subtree_sizes(links: DataFrame) -> DataFrame:
    """``reply_id``, ``num_descendants`` and ``max_depth_below`` for every reply of ``links``.

    Each round adds to a reply what lies less than 2^k links below it the sums of
    the replies exactly 2^k links below it, so no ancestor pairs are built. When a
    round leaves as many replies with an ancestor 2^k links up as before, these are
    on loops or lead into them. They are connected to no other reply, and only they
    are counted by pairs.
    """
    ids = links.select(F.col("id").alias("y"))
    jump = checkpoint(links.join(ids, links["parent_id"] == ids["y"]).select(F.col("id").alias("x"), "y"))
    sums = checkpoint(links.select(F.col("id").alias("x"), F.lit(1).cast("long").alias("n"), F.lit(0).alias("deep")))
    step, moving = 1, jump.count()
    while moving:
        below = (
            sums.join(jump, "x")
            .groupBy(F.col("y").alias("x"))
            .agg(F.sum("n").alias("more"), (F.max("deep") + step).alias("deeper"))
        )
        sums = checkpoint(
            sums.join(below, "x", "left").select(
                "x", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"), F.greatest("deep", "deeper").alias("deep")
            )
        )
        upper = jump.select(F.col("x").alias("y"), F.col("y").alias("z"))
        further = checkpoint(jump.join(upper, "y").select("x", F.col("z").alias("y")))
        left = further.count()
        if left == moving:
            break
        jump, moving, step = further, left, 2 * step
    sizes = sums.select(
        F.col("x").alias("reply_id"), (F.col("n") - 1).alias("num_descendants"), F.col("deep").alias("max_depth_below")
    )
    if not moving:
        return sizes
    looped = jump.select(F.col("x").alias("id"))
    pairs = ancestor_pairs(links.join(looped, "id", "left_semi")).where("reply_id <> ancestor_id")
    below = pairs.groupBy(F.col("ancestor_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("deep")
    )
    counted = looped.join(below, "id", "left").select("id", F.coalesce("n", F.lit(0)), F.coalesce("deep", F.lit(0)))
    return sizes.join(looped.toDF("reply_id"), "reply_id", "left_anti").union(counted)


def reply_subtree_sizes(forum: Forum) -> DataFrame:
    """For every reply: how many other replies lie below it, and how deep."""
    return subtree_sizes(_links(forum))


REPLY_SUBTREE_SIZES_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id FROM replies),
walk(start, anc, d) AS (
  SELECT c.id, p.id, 1 FROM r c JOIN r p ON c.parent_id = p.id
  UNION ALL
  SELECT w.start, p.id, w.d + 1
  FROM walk w JOIN r a ON a.id = w.anc JOIN r p ON a.parent_id = p.id
  WHERE w.d < (SELECT COUNT(*) FROM r)),
pairs AS (SELECT start, anc, MIN(d) AS d FROM walk WHERE start <> anc GROUP BY 1, 2),
b AS (SELECT anc, COUNT(*) AS n, MAX(d) AS m FROM pairs GROUP BY 1)
SELECT r.id AS reply_id, COALESCE(b.n, 0) AS num_descendants,
       CAST(COALESCE(b.m, 0) AS INTEGER) AS max_depth_below
FROM r LEFT JOIN b ON b.anc = r.id
"""


def question_thread_stats(forum: Forum) -> DataFrame:
    """Per existing question with replies: threads, deepest nesting, broken replies."""
    replies = forum.distinct("replies").select("id", "parent_id", "question_id")
    roots = thread_roots(replies.select("id", "parent_id"))
    q = forum.questions.select(F.col("id").alias("q_id"))
    r = replies.join(q, replies["question_id"] == q["q_id"], "left_semi")
    joined = r.join(roots, r["id"] == roots["reply_id"])
    return joined.groupBy("question_id").agg(
        F.count_if(F.col("parent_id").isNull()).alias("num_threads"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(F.col("root_id").isNull()).alias("broken_replies"),
    )


QUESTION_THREAD_STATS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id, question_id FROM replies),
walk(start, cur, parent, depth) AS (
  SELECT id, id, parent_id, 0 FROM r
  UNION ALL
  SELECT w.start, r.id, r.parent_id, w.depth + 1
  FROM walk w JOIN r ON r.id = w.parent
  WHERE w.depth < (SELECT COUNT(*) FROM r)),
roots AS (
  SELECT r.id, r.parent_id, r.question_id, w.cur AS root_id, w.depth
  FROM r LEFT JOIN walk w ON w.start = r.id AND w.parent IS NULL)
SELECT question_id, COUNT(*) FILTER (WHERE parent_id IS NULL) AS num_threads,
       CAST(MAX(depth) AS INTEGER) AS max_depth,
       COUNT(*) FILTER (WHERE root_id IS NULL) AS broken_replies
FROM roots WHERE question_id IN (SELECT id FROM questions) GROUP BY 1
"""


def reply_thread_widths(forum: Forum) -> DataFrame:
    """Shape of every thread: its replies, deepest level and widest level.

    One row per root reply: root_id, num_replies (the root and every reply
    whose chain reaches it), max_depth, and max_width, the largest number of
    replies at one depth below the root (0 for a lone root). Counted per
    (root, depth) first, so a huge thread is reduced map-side.
    """
    roots = thread_roots(_links(forum)).where(F.col("root_id").isNotNull())
    per_level = roots.groupBy("root_id", "depth").agg(F.count(F.lit(1)).alias("n"))
    return per_level.groupBy("root_id").agg(
        F.sum("n").cast("bigint").alias("num_replies"),
        F.max("depth").cast("int").alias("max_depth"),
        F.coalesce(F.max(F.when(F.col("depth") > 0, F.col("n"))), F.lit(0)).cast("bigint").alias("max_width"),
    )


REPLY_THREAD_WIDTHS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_id FROM replies),
walk(start, cur, parent, depth) AS (
  SELECT id, id, parent_id, 0 FROM r
  UNION ALL
  SELECT w.start, r.id, r.parent_id, w.depth + 1
  FROM walk w JOIN r ON r.id = w.parent
  WHERE w.depth < (SELECT COUNT(*) FROM r)),
roots AS (SELECT w.cur AS root_id, w.depth FROM walk w WHERE w.parent IS NULL),
lv AS (SELECT root_id, depth, COUNT(*) AS n FROM roots GROUP BY 1, 2)
SELECT root_id, CAST(SUM(n) AS BIGINT) AS num_replies, CAST(MAX(depth) AS INTEGER) AS max_depth,
       CAST(COALESCE(MAX(n) FILTER (WHERE depth > 0), 0) AS BIGINT) AS max_width
FROM lv GROUP BY 1
"""
