"""Suggest existing questions whose titles are like that of a new one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.ranking import top_k_per_group
from agora.functions.text import words
from agora.sources.storage import stored_table
from agora.sources.tables import Forum

# A word is rare if at most so many titles have it, or at most this share of them.
RARE_TITLES, RARE_SHARE = 10, 0.01
_SLACK = 2e-6


def title_words(title: str) -> Column:
    """The distinct words of a title, sorted."""
    return F.array_sort(F.array_distinct(words(title)))


def _total(terms: Column | str) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, t: total - t["minus"])


def _words_of(terms: Column) -> Column:
    return F.transform(terms, lambda t: t["word"])


def _weighed(titles: DataFrame, key: str, weights: DataFrame, default: float) -> DataFrame:
    """``key``, ``terms`` (each word with its weight, heaviest first), ``weight`` (their sum), ``rare`` and ``common`` words."""
    terms = titles.select(key, F.explode("words").alias("word")).join(weights, "word", "left")
    term = F.struct((-F.coalesce("w", F.lit(default))).alias("minus"), "word", F.coalesce("rare", F.lit(True)).alias("rare"))
    terms = terms.groupBy(key).agg(F.array_sort(F.collect_list(term)).alias("terms")).withColumn("weight", _total("terms"))
    rare, common = F.filter("terms", lambda t: t["rare"]), F.filter("terms", lambda t: ~t["rare"])
    return terms.withColumn("rare", _words_of(rare)).withColumn("common", _words_of(common))


def _pairs(items: str) -> Column:
    """Every two items of an array, in its order."""
    return F.flatten(
        F.transform(items, lambda a, k: F.transform(F.slice(items, k + 2, F.size(items)), lambda b: F.array(a, b)))
    )


def _contenders(titles: DataFrame, block: list[str], n: int) -> DataFrame:
    """Leave out titles for which ``n`` others of their block are no heavier and have smaller ids.

    The others are dealt into ``n`` hands by id, and each hand must hold such a title.
    """
    by_id = Window.partitionBy(*block).orderBy("id")
    dealt = titles.withColumn("hand", F.row_number().over(by_id) % n)
    before = by_id.rowsBetween(Window.unboundedPreceding, -1)
    lightest = [F.coalesce(F.min(F.when(F.col("hand") == k, F.col("weight"))).over(before), F.lit(math.inf)) for k in range(n)]
    return dealt.withColumn("limit", F.array_max(F.array(*lightest))).where("weight < limit").drop("hand", "limit")


def _matches(new: DataFrame, old: DataFrame) -> DataFrame:
    """``new_words``, ``id``, ``similarity`` of the titles that meet by a key, each pair once; none below ``least``.

    A pair counts at the key that is made of its first two rare words in common, or of
    the only one, or of none.
    """
    shared = F.filter("new_terms", lambda t: F.array_contains("words", t["word"]))
    pairs = new.withColumn("key", F.explode("keys")).join(old, "key").withColumn("shared", shared)
    met = F.slice(_words_of(F.filter("shared", lambda t: t["rare"])), 1, 2)
    both = _total("shared")
    similarity = F.round(both / (F.col("new_weight") + F.col("weight") - both), 6)
    pairs = pairs.where((met == F.col("key")) & (both > 0)).withColumn("similarity", similarity)
    return pairs.where("similarity >= least").select("new_words", "id", "similarity")


def similar_existing_questions(forum: Forum, n: int = 5) -> DataFrame:
    """For every new question, the ``n`` existing ones with the most similar titles.

    New questions are the saves without an id that have a title. A word weighs
    ln(questions / questions with it in their title); the similarity of two titles is
    the weight of their common words over that of all their words. Titles that share
    no word of any weight are never suggested. Ties go to the smaller question id.

    Exact without comparing all titles that share a word. Those with two rare words in
    common are few, and all are compared. The others with the same rare word (or none)
    and the same frequent words form a block: they differ for a new title only by the
    weight of their other words, so the lightest of each block stand for it. The ``n``
    lightest give a first bound, and only titles that reach it are ranked.
    """
    if int(n) < 1:
        raise ValueError(f"n must be positive, got {n!r}")
    total = forum.questions.count()
    titles = forum.questions.select("id", title_words("title").alias("words")).where(F.size("words") > 0)
    titles = stored_table(titles, "titles")
    counts = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rare = F.col("d") <= max(RARE_TITLES, RARE_SHARE * total)
    weights = counts.select("word", F.log(F.lit(float(total)) / F.col("d")).alias("w"), rare.alias("rare"))
    weights = stored_table(weights, "weights")
    highest = math.log(max(total, 1))
    titles = top_k_per_group(titles, ["words"], [F.asc("id")], n, salt_by=["id"]).drop("rank")
    old = _weighed(titles, "id", weights, highest).withColumn("words", _words_of("terms")).drop("terms")
    old = stored_table(old, "titles")

    none = old.withColumn("key", F.array().cast("array<string>")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(32)))
    none = _contenders(none, ["common", "part"], n).drop("part")
    one = old.withColumn("key", F.explode(F.transform("rare", lambda w: F.array(w))))
    blocks = _contenders(none.unionByName(one), ["key", "common"], n)
    place = F.row_number().over(Window.partitionBy("key", "common").orderBy("weight", "id"))
    blocks = stored_table(blocks.select("key", "words", "id", "weight", place.alias("place")), "blocks")
    two = old.select(F.explode(_pairs("rare")).alias("key"), "words", "id", "weight")

    saves = forum.table("question_saves").where(F.col("id").isNull() & F.col("title").isNotNull())
    saves = stored_table(saves.select("save_id", title_words("title").alias("new_words")).distinct(), "new-titles")
    asked = saves.select(F.col("new_words").alias("words")).where(F.size("words") > 0).distinct()
    new = _weighed(asked, "words", weights, highest)
    names = {"words": "new_words", "terms": "new_terms", "weight": "new_weight", "rare": "new_rare", "common": "new_common"}
    new = stored_table(new.withColumnsRenamed(names), "new-terms")

    order = [F.desc("similarity"), F.asc("id")]
    single = F.transform("new_rare", lambda w: F.array(w))
    first = _matches(new.withColumn("keys", single).withColumn("least", F.lit(0.0)), blocks.where(F.col("place") <= n).drop("place"))
    bound = top_k_per_group(first, ["new_words"], order, n, salt_by=["id"], salt_buckets=1).where(F.col("rank") == n)
    new = new.join(bound.select("new_words", F.col("similarity").alias("least")), "new_words", "left")
    new = stored_table(new.withColumn("least", F.coalesce("least", F.lit(0.0))), "new-terms")

    # Without any rare word in common, a title shares at most the frequent words of the new one.
    frequent = _total(F.filter("new_terms", lambda t: ~t["rare"]))
    can_win = frequent >= (F.col("least") - _SLACK) * F.col("new_weight")
    nothing = F.array(F.array().cast("array<string>"))
    keys = F.when(can_win, F.concat(single, nothing)).otherwise(single)
    found = _matches(new.withColumn("keys", keys), blocks.drop("place"))
    found = found.unionByName(_matches(new.withColumn("keys", _pairs("new_rare")), two))
    best = top_k_per_group(found, ["new_words"], order, n, salt_by=["id"])
    return saves.join(best, "new_words").select("save_id", "rank", F.col("id").alias("question_id"), "similarity")
