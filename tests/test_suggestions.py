"""Suggested questions against a comparison of every new title with every existing one."""

import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from agora.operators import suggestions
from agora.plans import queries as Q
from agora.sources.tables import Forum


def _words(title):
    text = unicodedata.normalize("NFC", title).casefold()
    solid = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
    return frozenset(solid.split(" ")) - {""}


def _expected(questions, saves, n=5):
    titles = [(q["id"], _words(q["title"])) for q in questions]
    used = Counter(w for _, words in titles for w in words)
    weight = defaultdict(lambda: math.log(len(titles)), {w: math.log(len(titles) / d) for w, d in used.items()})
    out = {}
    for save, title in {(s["save_id"], s["title"]) for s in saves if s["id"] is None and s["title"] is not None}:
        new, found = _words(title), []
        for question, words in titles:
            both = sum(weight[w] for w in new & words)
            if both > 0:
                found.append((-round(both / sum(weight[w] for w in new | words), 6), question))
        out |= {(save, rank): (q, -s) for rank, (s, q) in enumerate(sorted(found)[:n], 1)}
    return out


def _check(got, want):
    """Same rows; a value on the edge between two roundings may swap neighbours."""
    got = {(r["save_id"], r["rank"]): (r["question_id"], r["similarity"]) for r in got}
    assert set(got) == set(want)
    assert all(abs(got[k][1] - want[k][1]) < 1.5e-6 for k in want)
    assert sum(got[k][0] != want[k][0] for k in want) <= len(want) // 1000


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_suggestions_equal_brute_force(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    questions, saves = (spark.read.parquet(f"{path}/{t}.parquet").collect() for t in ("questions", "question_saves"))
    _check(Q.similar_existing_questions(spark, path).collect(), _expected(questions, saves))


def test_suggestions_for_built_titles(spark):
    # Made-up titles: copies, a word in every title, no words at all, accents and word order.
    titles = ["the cat"] * 30 + [f"the dog number {k}" for k in range(30)] + ["the Café, Straße!", "THE", "the ...", "the zebra"]
    questions = spark.createDataFrame([(k, t) for k, t in enumerate(titles)], "id long, title string")
    new = ["cat THE the", "strasse café", "?!", "", None, "the", "unknown words", "zebra number 7 dog", "cat"]
    rows = [(k, None, t) for k, t in enumerate(new)] + [(0, None, new[0]), (99, 5, "the cat")]
    saves = spark.createDataFrame(rows, "save_id long, id long, title string")
    got = suggestions.similar_existing_questions(Forum.of(spark, questions=questions, question_saves=saves))
    _check(got.collect(), _expected(questions.collect(), saves.collect()))
    none = Forum.of(spark, questions=questions.where("false"), question_saves=saves)
    assert suggestions.similar_existing_questions(none).count() == 0


def test_few_titles_stand_for_a_block(spark):
    """Of many titles that differ only in weight, few are compared, and among them are the best of any ids."""
    rng = random.Random(5)
    titles = [(k, rng.choice([7.0, 7.5, rng.uniform(7, 12)])) for k in range(3000)]
    frame = spark.createDataFrame([(["cat"], *t) for t in titles], "key array<string>, id long, weight double")
    kept = {(r["id"], r["weight"]) for r in suggestions._contenders(frame, ["key"], 5).collect()}
    assert len(kept) < 100
    for first in (0, 1500, 2900):
        frame_from = frame.where(f"id >= {first}")
        left = {(r["id"], r["weight"]) for r in suggestions._contenders(frame_from, ["key"], 5).collect()}
        for step in (1e-9, 0.1, 1.0):
            best = sorted((t for t in titles if t[0] >= first), key=lambda t: (round(t[1] / step), t[0]))[:5]
            assert set(best) <= left


def test_suggestions_for_many_titles_with_the_same_words(spark):
    """Made-up titles of few frequent and some rare words, so that most share one rare word with many others."""
    rng = random.Random(7)
    def title():
        return " ".join(rng.sample(["how", "can", "i", "the", "my"], 3) + [f"w{int(rng.triangular(0, 150, 20))}" for _ in range(rng.choice([0, 1, 2, 2, 3]))])

    questions = spark.createDataFrame([(k, title()) for k in range(3000)], "id long, title string")
    saves = spark.createDataFrame([(k, None, title()) for k in range(200)], "save_id long, id long, title string")
    got = suggestions.similar_existing_questions(Forum.of(spark, questions=questions, question_saves=saves))
    _check(got.collect(), _expected(questions.collect(), saves.collect()))
