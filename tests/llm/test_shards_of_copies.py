"""Groups of copies stay in one shard, even where most documents have copies."""

import random
from collections import Counter

import pytest

from agora.llm import sharding


@pytest.mark.parametrize("copies, largest, cut", [(3800, 50, 7), (4000, 400, 7), (4000, 3, 7)])
def test_groups_are_cut_at_borders_only(spark, copies, largest, cut):
    rng = random.Random(copies + largest)
    texts, group = [], 0
    while len(texts) < copies:
        texts += [f"copy {group:05}"] * rng.randrange(2, largest + 1)
        group += 1
    texts = texts[:copies] + [f"text {k:05}" for k in range(4000 - copies)]
    rng.shuffle(texts)
    shards, sizes = {}, Counter()
    for r in sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert sum(map(len, shards.values())) - len(shards) <= cut
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 11


def test_a_group_of_a_third_and_long_texts(spark):
    """One group is larger than a shard, and one document as long as many others."""
    texts = ["same"] * 1000 + [f"pair {k // 2:04}" for k in range(1000)] + [f"text {k:04}" for k in range(999)] + ["long " * 90]
    shards, sizes = {}, Counter()
    for r in sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 10
    assert [t for t, s in shards.items() if len(s) > 1 and t != "same"] == []


def test_groups_repeated_for_slices_are_not_sent_to_every_task(spark, capsys):
    rows = spark.range(100).selectExpr("id AS node", "id AS near", "cast(id % 16 - 8 AS int) AS row_slice")
    groups = spark.range(100).selectExpr("id AS near", "cast(id % 8 AS int) AS shard")
    joined = sharding._with_group(rows, groups)
    joined.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert joined.count() == 100
