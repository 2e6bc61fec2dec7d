"""Benchmark leaks: rare seeds, items without an id, long texts and odd tables; all texts are made up."""

import random

from agora.llm import decontamination

SCHEMA = "doc_id long, text string, item_id string, gram long, score string"


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))


def test_common_phrases_are_no_seeds_and_items_need_no_id(spark):
    rng = random.Random(12)
    phrase = "what is the"
    items = [(None, f"{phrase} {sentence(rng, 20)}"), (None, sentence(rng, 20)), (3, f"{phrase} name")]
    texts = [f"{sentence(rng, 30)} {phrase} {sentence(rng, 30)}" for _ in range(400)]
    texts += [items[0][1], items[1][1], f"{sentence(rng, 50_000)} {items[0][1]}", f"say {phrase} name"]
    docs = spark.createDataFrame([(k, t, "x", 1, "y") for k, t in enumerate(texts)], SCHEMA)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, table, min_score=0.9, sketch_bits=17).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found if r["item_id"] is None) == [(400, None), (401, None), (402, None)]
    assert {r["doc_id"] for r in found if r["item_id"] == 3} == {403}


def test_common_seeds_are_left_out(spark):
    seeds = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 10)], "item_row long, gram long")
    met = spark.createDataFrame([(k, 10) for k in range(500)] + [(1, 11), (2, 12)], "passage_id long, gram long")
    # An item that has common sequences only keeps them.
    assert sorted(map(tuple, decontamination._rare(seeds, met).collect())) == [(1, 11), (1, 12), (2, 10)]


def test_leaked_rows_are_dropped_with_all_columns_kept(spark):
    docs = spark.createDataFrame([(1, "one two three four", "a", 1, "b"), (1, "other words", "a", 1, "b"), (None, None, None, None, None)], SCHEMA)
    items = spark.createDataFrame([(None, "one two three four"), (None, "one two three four")], "item_id long, text string")
    kept = decontamination.drop_leaks(docs, items, sketch_bits=17)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", "other words"]
    assert decontamination.drop_leaks(docs, items.limit(0), sketch_bits=17).count() == 3
