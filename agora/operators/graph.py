"""Graph jobs: pairs with a common audience, mutual likers, and a liker-weighted author rank."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import ranked_top_n
from agora.functions.components import components
from agora.functions.rank_parts import EDGES_SCHEMA, RANKS_SCHEMA, packed_edges, passed_on, ranked_nodes
from agora.sources.storage import checkpoint, stored_table
from agora.sources.tables import Forum

PROBE = 200


def _pair_counts(marks: DataFrame) -> DataFrame:
    a = marks.select("user_id", F.col("item").alias("a"))
    b = marks.select("user_id", F.col("item").alias("b"))
    return a.join(b, "user_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))


def most_shared_pairs(marks: DataFrame, n: int, probe: int = PROBE) -> DataFrame:
    """``rank``, ``a``, ``b``, ``common``: the ``n`` pairs of items with the most users in common.

    ``marks``: ``user_id`` and ``item``; repeats count once. Exact, without
    pairing every two items of every user: the pairs among the ``probe`` most
    used items are counted first. The ``n``-th best count there is one that the
    true ``n``-th best pair reaches too, and no pair has more users in common than
    either item has users, so only items with that many users are paired. With
    fewer than ``n`` pairs among the probed items, every item is.
    """
    if n is None or int(n) < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    n = int(n)
    marks = stored_table(marks.distinct(), "marks")
    users = marks.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    heads = users.orderBy(F.desc("users"), "item").limit(probe).select("item")
    best = _pair_counts(marks.join(heads, "item", "left_semi")).orderBy(F.desc("common")).limit(n)
    least, found = best.agg(F.min("common"), F.count(F.lit(1))).first()
    keep = users.where(F.col("users") >= (least if n and found == n else 1)).select("item")
    pairs = _pair_counts(marks.join(keep, "item", "left_semi"))
    return ranked_top_n(pairs, n, [F.desc("common"), F.asc("a"), F.asc("b")])


def co_liked_questions(forum: Forum, n: int = 100, probe: int = PROBE) -> DataFrame:
    """The ``n`` question pairs liked by the most users in common."""
    marks = forum.likes.select("user_id", F.col("question_id").alias("item"))
    return most_shared_pairs(marks, n, probe).toDF("rank", "question_a", "question_b", "common_likers")


CO_LIKED_QUESTIONS_SQL = """
WITH l AS (SELECT DISTINCT user_id, question_id FROM question_likes),
p AS (SELECT a.question_id AS question_a, b.question_id AS question_b, COUNT(*) AS common_likers
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.question_id < b.question_id GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY common_likers DESC, question_a, question_b) AS INTEGER) AS rank,
       question_a, question_b, common_likers
FROM p ORDER BY common_likers DESC, question_a, question_b LIMIT 100
"""


def follower_overlap_authors(forum: Forum, n: int = 100, probe: int = PROBE) -> DataFrame:
    """The ``n`` author pairs whose questions share the most followers.

    Following several questions of an author counts once.
    """
    follows = forum.follows.select("user_id", "question_id").distinct()
    authors = forum.questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("item"))
    marks = follows.join(authors, "question_id").select("user_id", "item")
    return most_shared_pairs(marks, n, probe).toDF("rank", "author_a", "author_b", "common_followers")


FOLLOWER_OVERLAP_AUTHORS_SQL = """
WITH f AS (SELECT DISTINCT f.user_id, q.author_id FROM question_followers f JOIN questions q ON q.id = f.question_id),
p AS (SELECT a.author_id AS author_a, b.author_id AS author_b, COUNT(*) AS common_followers
      FROM f a JOIN f b ON a.user_id = b.user_id AND a.author_id < b.author_id GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY common_followers DESC, author_a, author_b) AS INTEGER) AS rank,
       author_a, author_b, common_followers
FROM p ORDER BY common_followers DESC, author_a, author_b LIMIT 100
"""


def _likes_by_question(forum: Forum) -> DataFrame:
    """``src``, ``dst``, ``likes``: how many likes a user gave to each existing question of another.

    Likes are counted for each user and question before they meet the questions,
    so a question with very many likes is a small part of that join. Copies of a
    like are removed where its user and question are counted, in the same shuffle.
    """
    parts = int(forum.spark.conf.get("spark.sql.shuffle.partitions"))
    likes = forum.likes.select("id", "user_id", "question_id").repartition(parts, "user_id", "question_id")
    given = (likes if forum.deduplicated else likes.distinct()).groupBy("user_id", "question_id").agg(F.count(F.lit(1)).alias("likes"))
    q = forum.questions.select(F.col("id").alias("question_id"), "author_id")
    others = given.join(q, "question_id").where(F.col("user_id") != F.col("author_id"))
    return others.select(F.col("user_id").alias("src"), F.col("author_id").alias("dst"), "likes")


def likes_between_users(forum: Forum) -> DataFrame:
    """``src``, ``dst``, ``likes``: how many likes a user gave to another's existing questions."""
    return _likes_by_question(forum).groupBy("src", "dst").agg(F.sum("likes").alias("likes"))


def reciprocal_likers(forum: Forum) -> DataFrame:
    """Pairs of users who like each other's questions, and the ring each pair belongs to.

    A ring holds all users that such pairs connect; its id is the smallest of them.
    """
    given = stored_table(likes_between_users(forum), "given_likes")
    back = given.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("likes").alias("likes_b_to_a"))
    pairs = given.where("src < dst").join(back, ["src", "dst"])
    pairs = stored_table(pairs.toDF("user_a", "user_b", "likes_a_to_b", "likes_b_to_a"), "mutual_likes")
    rings = components(pairs.select(F.col("user_a").alias("a"), F.col("user_b").alias("b")))
    return pairs.join(rings.toDF("user_a", "ring_id"), "user_a")


def like_graph(forum: Forum) -> DataFrame:
    """Weighted edges liker -> author, one for each question: distinct like ids on existing questions, no self edges."""
    return _likes_by_question(forum).select("src", "dst", F.col("likes").cast("double").alias("w"))


CHECKPOINT_EVERY = 5
EDGES_A_PART = 1 << 22
# Below this relative change, single precision is far more exact than the result needs.
SMALL_CHANGE = 0.01


def _iteration(damping: float, spread: float) -> Callable:
    return lambda edges, ranks: passed_on(edges, ranks, damping, spread)


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_iter: int = 200) -> DataFrame:
    """PageRank over weighted edges (src, dst, w), which may repeat; nodes are every edge end.

    Mass of nodes without outgoing edges is spread evenly over all nodes, so
    ranks sum to 1. Nodes are dealt to parts by a hash, so many that a part has
    some ``EDGES_A_PART`` edges, which stay where they are. In each iteration a
    part sends one number for each node it points to: what the last change of
    its ranks adds there. Two scalars are read back (the change on dangling nodes
    and the largest relative change, which stops the loop below ``tol``; the
    distance to the fixed point is then within about ``tol / (1 - damping)``).
    Ranks that have not settled after ``max_iter`` iterations raise an error.
    """
    spark = edges.sparkSession
    edges = stored_table(edges.select("src", "dst", "w"), "edges")
    parts = max(spark.sparkContext.defaultParallelism, -(-edges.count() // EDGES_A_PART))
    part_of = {end: F.pmod(F.xxhash64(end), F.lit(parts)).cast("int") for end in ("src", "dst")}
    dealt = edges.withColumn("part", part_of["src"]).repartition("part").withColumn("target", part_of["dst"])
    # Kept in memory: a cached relation keeps its partitioning, so no iteration moves the edges.
    packed = dealt.groupBy("part").applyInArrow(packed_edges, EDGES_SCHEMA)
    packed = packed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").persist()
    held = ranks = packed.groupBy("part").applyInArrow(lambda e: passed_on(e, None, damping, 0.0), RANKS_SCHEMA).persist()
    try:
        n, dangling = ranks.agg(F.sum("nodes"), F.sum("dangling")).first()
        if not n:
            return spark.createDataFrame([], "user_id bigint, rank double")
        # Ranks are n times their share until the end. They start at 1, of which the first iteration takes back the damped part.
        spread = damping * dangling / n - damping
        for i in range(1, max_iter + 1):
            both = packed.groupBy("part").cogroup(ranks.groupBy("part"))
            ranks = both.applyInArrow(_iteration(damping, spread), RANKS_SCHEMA)
            ranks = checkpoint(ranks) if i % CHECKPOINT_EVERY == 0 else ranks.persist()
            dangling, moved = ranks.agg(F.sum("dangling"), F.max("moved")).first()
            held.unpersist()
            held = ranks
            if moved < tol:
                break
            spread = damping * dangling / n
            if moved < SMALL_CHANGE:
                ranks = ranks.withColumn("sent", F.col("sent").cast("array<float>"))
        else:
            raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations")
        last = ranks.where("rank IS NOT NULL").groupBy("part")
        found = packed.groupBy("part").cogroup(last).applyInArrow(ranked_nodes, "user_id bigint, rank double")
        return stored_table(found.select("user_id", (F.col("rank") / n).alias("rank")), "ranks")
    finally:
        held.unpersist()
        packed.unpersist()


def author_like_rank(forum: Forum) -> DataFrame:
    """Users ranked by the likes their questions draw, weighted by the likers' own rank."""
    return page_rank(like_graph(forum))


def liker_triangles(forum: Forum) -> DataFrame:
    """How many triangles each user forms with others, where a like links liker and author.

    ``closeness``: the share of the pairs among a user's linked users that are linked too
    (null with one link). Each link points from the user with fewer links to the one with
    more, so even a user whom everybody is linked to has few links that point away, and
    only those are paired: a triangle is found once, at its user with the fewest links.
    """
    likes = forum.likes.select("question_id", "user_id").distinct()
    authors = forum.questions.select(F.col("id").alias("question_id"), "author_id")
    pairs = likes.join(authors, "question_id").where("user_id <> author_id")
    links = stored_table(
        pairs.select(F.least("user_id", "author_id").alias("a"), F.greatest("user_id", "author_id").alias("b")).distinct(), "links"
    )
    ends = links.select(F.explode(F.array("a", "b")).alias("user_id"))
    degrees = stored_table(ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("links")), "degrees")
    rank = F.struct("links", "user_id")
    low = degrees.select(F.col("user_id").alias("a"), rank.alias("a_rank"))
    high = degrees.select(F.col("user_id").alias("b"), rank.alias("b_rank"))
    ranked = links.join(low, "a").join(high, "b")
    fewer, more = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    pointed = stored_table(ranked.select(fewer["user_id"].alias("a"), more["user_id"].alias("b"), more.alias("b_rank")), "links")
    other = pointed.select("a", F.col("b").alias("c"), F.col("b_rank").alias("c_rank"))
    corners = pointed.join(other, "a").where("b_rank < c_rank").select("a", "b", "c")
    closed = corners.join(pointed.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
    counts = closed.select(F.explode(F.array("a", "b", "c")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    found = degrees.join(counts, "user_id", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0).cast("long")))
    around = F.col("links") * (F.col("links") - 1) / 2
    return found.select("user_id", "links", "triangles", F.when(F.col("links") > 1, F.col("triangles") / around).alias("closeness"))


LIKER_TRIANGLES_SQL = """
WITH e AS (SELECT DISTINCT l.user_id AS a, q.author_id AS b FROM question_likes l JOIN questions q ON q.id = l.question_id
           WHERE l.user_id <> q.author_id),
n AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
d AS (SELECT a AS user_id, COUNT(*) AS links FROM n GROUP BY 1),
t AS (SELECT x.a AS user_id, COUNT(*) AS triangles
      FROM n x JOIN n y ON y.a = x.b JOIN n z ON z.a = y.b AND z.b = x.a WHERE x.b < y.b GROUP BY 1)
SELECT user_id, links, COALESCE(triangles, 0) AS triangles,
       CASE WHEN links > 1 THEN COALESCE(triangles, 0) / (links * (links - 1) / 2) END AS closeness
FROM d LEFT JOIN t USING (user_id)
"""
