"""Full-text search in questions and replies, from a stored index.

The index has one row for every word of every post, with the two words that follow it,
files sorted by word, and a directory that tells which files hold a word and how often.
A search opens only the files that the directory names for its own words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.ranking import top_k_per_group
from agora.functions.text import words
from agora.sources.storage import data_files, fresh_folder, stored_table
from agora.sources.tables import Forum

_POST = ["post_type", "post_id"]
# A word and those that follow it in the text, null after its end.
_RUN = ["word", "second", "third"]
_PLACE = [*_RUN, *_POST, "position"]
_INDEX = "word string, second string, third string, post_type string, post_id bigint, position int, length int"
FILTER_BITS = 23


def forum_posts(forum: Forum) -> DataFrame:
    """``post_type``, ``post_id`` and ``text`` of every question (title and body) and every reply."""
    asked = forum.distinct("questions").select(F.lit("question").alias("post_type"), F.col("id").alias("post_id"), F.concat_ws(" ", "title", "body").alias("text"))
    replies = forum.distinct("replies").select(F.lit("reply").alias("post_type"), F.col("id").alias("post_id"), F.col("body").alias("text"))
    return asked.unionByName(replies)


def write_search_index(spark: SparkSession, path: str | Forum, out: str | None = None, words_per_file: int = 20_000_000) -> str:
    """Index all posts of the forum in the new folder ``out`` and return that folder.

    A very common word is spread over several tasks and files. The totals are written
    last, so an index that has them is complete.
    """
    forum = path if isinstance(path, Forum) else Forum.read(spark, path)
    out = (out or fresh_folder(spark, "search_index")).rstrip("/")
    posts = forum_posts(forum)
    texts = posts.select(*_POST, words("text").alias("words")).withColumn("length", F.size("words"))
    placed = texts.select("*", F.posexplode("words").alias("position", "word"))
    after = (F.get("words", F.col("position") + k).alias(_RUN[k]) for k in (1, 2))
    placed = placed.select("word", *after, *_POST, "position", "length").hint("rebalance", "word")
    placed.select(*_PLACE, "length").sortWithinPartitions(*_PLACE).write.option("maxRecordsPerFile", words_per_file).parquet(f"{out}/words")

    stored = spark.read.schema(_INDEX).parquet(f"{out}/words")
    directory = stored.select("word", "_metadata.file_path").groupBy("word", "file_path").agg(F.count(F.lit(1)).alias("times"))
    directory.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{out}/directory")
    totals = spark.createDataFrame([(posts.count(), stored.count())], "posts bigint, words bigint")
    totals.coalesce(1).write.parquet(f"{out}/totals")
    return out


def _runs(phrases: DataFrame) -> DataFrame:
    """The runs of up to three words that make up each phrase: ``at`` is a run's place in it, ``runs`` their number."""
    size = F.size("phrase")
    length = F.least(size, F.lit(len(_RUN)))
    count = F.ceil(size / len(_RUN)).cast("int")
    at = F.explode(F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.least(k * len(_RUN), size - length)))
    runs = phrases.select("phrase_id", "phrase", length.alias("run_length"), count.alias("runs"), at.alias("at"))
    return runs.select("phrase_id", "run_length", "runs", "at", *(F.get("phrase", F.col("at") + k).alias(w) for k, w in enumerate(_RUN)))


def _places(placed: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Where in the posts the runs stand, given as the ``start`` of their phrase.

    Most of the index is left out before the join by a filter of fixed size: a bit is set
    for the hash of each run asked for.
    """
    bit = F.shiftrightunsigned(F.xxhash64(*keys), 64 - FILTER_BITS)
    in_mask = (bit % 64).cast("int")
    mask = F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")
    masks = runs.select(F.floor(bit / 64).alias("slot"), in_mask.alias("bit")).groupBy("slot").agg(mask)
    likely = placed.withColumns({"slot": F.floor(bit / 64), "bit": in_mask}).join(F.broadcast(masks), "slot")
    likely = likely.where(F.getbit("mask", F.col("bit")) == 1).select(*keys, *_POST, "position", "length")
    found = likely.join(runs.select(*keys, "phrase_id", "runs", "at"), keys).withColumn("start", F.col("position") - F.col("at"))
    return found.where("start >= 0").select("phrase_id", "runs", *_POST, "length", "start")


def search_posts(spark: SparkSession, index: str, searches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` posts that match each search best.

    ``searches``: ``search_id`` and ``phrase``, an array as :func:`agora.functions.text.words`
    gives it. A post matches if it has these words side by side in this order. With
    f such places in a post of L words, where posts have A on average, its score is
    f / (f + 0.3 + 0.9 L / A). Ties go to questions, then to the smaller id. Searches
    without words or matches give no row.

    Equal phrases are looked up once. A phrase is cut into runs of three words, the last
    of which may overlap the one before; where all of them stand in their places, the phrase does.
    """
    if int(n) < 1:
        raise ValueError(f"n must be positive, got {n!r}")
    index = index.rstrip("/")
    asked = stored_table(searches.where(F.size("phrase") > 0).select("search_id", "phrase").distinct(), "searches")
    phrases = stored_table(asked.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    runs = stored_table(_runs(phrases), "runs")
    directory = spark.read.parquet(f"{index}/directory").join(runs.select("word"), "word", "left_semi")
    files = sorted(data_files(stored_table(directory, "searched-words")))
    placed = spark.read.schema(_INDEX).parquet(*files) if files else spark.createDataFrame([], _INDEX)

    lengths = sorted(r["run_length"] for r in runs.select("run_length").distinct().collect())
    starts = [_places(placed, runs.where(F.col("run_length") == k), _RUN[:k]) for k in lengths]
    starts = reduce(DataFrame.unionByName, starts or [_places(placed, runs, _RUN)])
    starts = starts.groupBy("phrase_id", *_POST, "length", "start", "runs").agg(F.count(F.lit(1)).alias("there"))
    found = starts.where("there = runs").groupBy("phrase_id", *_POST, "length").agg(F.count(F.lit(1)).alias("f"))

    totals = spark.read.parquet(f"{index}/totals").first()
    mean = totals["words"] / max(totals["posts"], 1)
    score = F.col("f") / (F.col("f") + 0.3 + F.lit(0.9) * F.col("length") / F.lit(mean))
    scored = found.select("phrase_id", *_POST, F.round(score, 6).alias("score"))
    best = top_k_per_group(scored, ["phrase_id"], [F.desc("score"), F.asc("post_type"), F.asc("post_id")], n, salt_by=_POST)
    return asked.join(phrases, "phrase").join(best, "phrase_id").select("search_id", "rank", *_POST, "score")
