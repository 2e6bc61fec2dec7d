"""The Merkle manifest against a plain Python tree."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from agora.llm import manifest

SCHEMA = "doc_id long, lang string, text string, part string, place long, digest string"


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings from the lowest level up."""
    paths, members, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for k, own in enumerate(members):
            if (k ^ 1) < len(level):
                for leaf in own:
                    paths[leaf].append(level[k ^ 1])
        members = [sum(members[k : k + 2], []) for k in range(0, len(level), 2)]
        level = [h(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], paths


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(7)
    leaves = docs.withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "text")).drop("text")
    proofs = manifest.prove(leaves, "lang", ["doc_id"])
    got = proofs.select(
        "doc_id",
        *(manifest.as_text(c) for c in ("leaf", "subroot", "root")),
        manifest.proof_digest("proof"),
        manifest.as_text(manifest.fold("leaf", "proof")),
        manifest.fold(F.unhex(F.sha2(F.lit("other"), 256)), "proof") == F.col("root"),
    ).collect()
    marked = [(lang, doc_id, h(*map(told, (doc_id, lang, text)))) for doc_id, lang, text in rows]
    marked.sort(key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    groups = [list(own) for _, own in groupby(marked, lambda r: r[0])]
    trees = [plain_tree([r[2] for r in own]) for own in groups]
    root, tops = plain_tree([t[0] for t in trees])
    want = [
        (doc_id, leaf, subroot, root, h(*path, *top), root, False)
        for own, (subroot, paths), top in zip(groups, trees, tops)
        for (_, doc_id, leaf), path in zip(own, paths)
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_matches_a_plain_tree(spark):
    """Groups of many sizes, null and odd names, null and repeated ids, repeated rows and a very long text."""
    rng = random.Random(5)
    sizes = {"en": 1500, "de": 257, "fr": 256, "": 5, None: 3, "Ü": 2, "z": 1, "-": 1, "=": 4}
    rows = [(rng.choice([k, k, None, 7]), lang, f"text {k}") for lang, n in sizes.items() for k in range(n)]
    check(spark, [*rows, rows[3], rows[3], (None, None, None), (10**12, "en", "é" * 300_000)])


def test_one_group_and_one_row(spark):
    check(spark, [(k, "en", None) for k in range(17)])
    check(spark, [(1, None, "alone")])


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.leaf_digest("doc_id"))
    assert manifest.prove(empty, "lang", ["doc_id"]).count() == 0
