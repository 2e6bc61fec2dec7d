"""Searches find what a plain scan finds, and open few of the index's files."""

import os
import re
import unicodedata

from pyspark.sql import functions as F

from agora.functions.text import words
from agora.plans import search
from agora.plans.search import search_posts, write_search_index
from agora.sources.storage import data_files
from agora.sources.tables import Forum

# Made up for the test: cases, accents in two written forms, repeated words, no words at all.
TEXTS = [
    "How do I sort a list? How do I sort?",
    "how DO i\n  sort a LIST",
    "Café au lait", "café AU lait!", "straße", "STRASSE",
    "go go go go", "go", "", "?!", None, "a list to sort",
] + [f"filler text number {i}" for i in range(60)]
PHRASES = ["how do I sort", "sort a list", "café au", "Strasse", "go go", "go go go", "list", "number 7", "not there", "sort do", "...", "text number"]


def plain_words(text):
    # Word characters but the underscore; the texts have no lone marks.
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text or "").casefold())


def plain_search(posts, phrase, n):
    phrase, texts = plain_words(phrase), {k: plain_words(t) for k, t in posts.items()}
    mean, found = sum(map(len, texts.values())) / len(texts), []
    for (kind, key), w in texts.items():
        f = sum(w[i : i + len(phrase)] == phrase for i in range(len(w) - len(phrase) + 1)) if phrase else 0
        if f:
            found.append((-round(f / (f + 0.3 + 0.9 * len(w) / mean), 6), kind, key))
    return [(rank, kind, key, -score) for rank, (score, kind, key) in enumerate(sorted(found)[:n], 1)]


def small_forum(spark):
    replies = [(i, t) for i, t in enumerate(TEXTS)]
    rows = spark.createDataFrame(replies + replies[:3], "id bigint, body string")
    questions = spark.createDataFrame([(1, "Sort", "a list"), (2, "go", None)], "id bigint, title string, body string")
    posts = {("reply", i): t for i, t in replies} | {("question", 1): "Sort a list", ("question", 2): "go"}
    return Forum.of(spark, questions=questions, replies=rows), posts


def test_equals_plain_search(spark):
    forum, posts = small_forum(spark)
    index = write_search_index(spark, forum)
    asked = spark.createDataFrame(list(enumerate(PHRASES)) * 2, "search_id int, text string")
    asked = asked.select("search_id", words("text").alias("phrase"))
    got = {}
    for search_id, *row in search_posts(spark, index, asked, 5).orderBy("search_id", "rank").collect():
        got.setdefault(search_id, []).append(tuple(row))
    want = {i: plain_search(posts, p, 5) for i, p in enumerate(PHRASES)}
    assert got == {i: rows for i, rows in want.items() if rows}


def test_empty_forum_and_no_searches(spark):
    forum, _ = small_forum(spark)
    none = Forum.of(spark, questions=forum.questions.limit(0), replies=forum.replies.limit(0))
    asked = spark.createDataFrame([(1, ["go"])], "search_id int, phrase array<string>")
    assert search_posts(spark, write_search_index(spark, none), asked).count() == 0
    assert search_posts(spark, write_search_index(spark, forum), asked.limit(0)).count() == 0


def test_a_search_opens_few_files(spark, sf001):
    index = write_search_index(spark, sf001, words_per_file=2_000)
    directory = spark.read.parquet(f"{index}/directory")
    word = directory.groupBy("word").agg(F.sum("times").alias("n")).orderBy("n", "word").first()["word"]
    of_word, all_files = data_files(directory.where(F.col("word") == word)), data_files(directory)
    assert len(all_files) > 40 and len(of_word) == 1
    asked = spark.createDataFrame([(1, [word])], "search_id int, phrase array<string>")
    found = search_posts(spark, index, asked)
    assert found.count() >= 1
    read = {os.path.basename(f) for f in found.inputFiles() if "/words/" in f}
    assert read == {os.path.basename(f) for f in of_word}


def test_only_places_with_three_right_words_are_looked_at(spark):
    # Made-up texts: each word is in all of them, the phrase in one.
    texts = ["one two three", "two one three", "three two one", "one three two"] * 10 + ["so one two three four"]
    replies = spark.createDataFrame(list(enumerate(texts[9:])), "id bigint, body string")
    questions = spark.createDataFrame([], "id bigint, title string, body string")
    index = write_search_index(spark, Forum.of(spark, questions=questions, replies=replies))
    placed = spark.read.schema(search._INDEX).parquet(f"{index}/words")
    runs = search._runs(spark.createDataFrame([(1, ["so", "one", "two", "three", "four"])], "phrase_id long, phrase array<string>"))
    found = search._places(placed, runs, search._RUN).select("post_id", "start").collect()
    assert [tuple(r) for r in found] == [(31, 0)] * 2
