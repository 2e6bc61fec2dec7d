"""Find documents that contain benchmark items, also as edited copies.

An item's short word sequences serve as seeds, but for those that are far more frequent
in the documents than its others. So an edited copy is found by any rare sequence that
the edits left whole, and a common phrase alone joins no item to most documents. The text around each place where a seed
occurs in a document is aligned word by word with the seed's items (Smith-Waterman),
which scores copies with words changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.prefix import stored
from agora.llm.sketch import build_sketch, reached
from agora.llm.textbatch import PLAIN, Block, blocks, ngram_hashes

SEED_WORDS = 3
MIN_SCORE = 0.5
SKETCH_BITS = 24
# A sequence found in this many times as many passages as an item's median one is no seed of the item.
COMMON = 100
MATCH, MISMATCH, GAP = 2, -1, -1


def _grams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word sequences that lie in one document, and their first words."""
    words = block.hashes()
    hashes = ngram_hashes(words, n)
    at = np.flatnonzero(block.room()[: len(hashes)] >= n)
    return hashes[at], at


def _item_grams(n: int):
    """Each item's word hashes and its sequences (a shorter item is one sequence)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), table=PLAIN):
                words = block.hashes()
                for k in range(len(block.words) - 1):
                    own = words[block.words[k] : block.words[k + 1]]
                    grams = ngram_hashes(own, min(n, len(own))) if len(own) else own
                    item = batch.column(0).slice(block.first + k, 1)
                    yield pa.RecordBatch.from_arrays(
                        [item, pa.array([own.view(np.int64).tolist()]), pa.array([grams.view(np.int64).tolist()])],
                        schema=pa.schema(
                            [("item_id", item.type), ("words", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64()))]
                        ),
                    )

    return run


def _known(grams: DataFrame, bits: int):
    """A bitmap of fixed size that lets the sequences of ``gram`` through, and few others."""

    def hashes(column: pa.Array) -> Iterator[np.ndarray]:
        yield column.to_numpy(zero_copy_only=False).view(np.uint64)

    sketch = build_sketch(grams.select(F.col("gram").alias("text")), hashes, bits, 1)
    return grams.sparkSession.sparkContext.broadcast(sketch)


def _passages(known, lengths: list[int], reach: int):
    """The stretch of words around each group of seeds in a document, with those seeds.

    ``lengths``: how many words seeds have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2), table=PLAIN):
                found = []
                for n in lengths:
                    hashes, at = _grams(block, n)
                    hit = reached(known.value, hashes)
                    found.append((hashes[hit], at[hit]))
                hashes, at = (np.concatenate(part) for part in zip(*found))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                hashes, at = hashes[order], at[order]
                words = block.hashes().view(np.int64)
                doc = np.searchsorted(block.words, at, "right") - 1
                new = np.flatnonzero((np.diff(at) > reach) | (np.diff(doc) > 0)) + 1
                firsts, lasts = np.append(0, new), np.append(new, len(at))
                lows = np.maximum(at[firsts] - reach, block.words[doc[firsts]])
                highs = np.minimum(at[lasts - 1] + max(lengths) + reach, block.words[doc[firsts] + 1])
                rows = pa.array(doc[firsts] + block.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(lows - block.words[doc[firsts]]),
                        pa.array([words[a:b] for a, b in zip(lows, highs)], pa.list_(pa.int64())),
                        pa.array([np.unique(hashes[a:b].view(np.int64)) for a, b in zip(firsts, lasts)], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "row_key", "first_word", "passage", "seeds"],
                )

    return run


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """Best score of a local alignment: 2 for an equal word, -1 for a changed, added or missing one."""
    steps = np.arange(len(passage) + 1) * -GAP
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best = 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, int(row.max()))
    return best


def _score(min_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for words, text in zip(batch.column("words"), batch.column("passage")):
                item = words.values.to_numpy(zero_copy_only=False)
                passage = text.values.to_numpy(zero_copy_only=False)
                full = MATCH * len(item)
                possible = MATCH * int(np.isin(item, passage).sum())
                scores.append(align(item, passage) / full if possible >= min_score * full else 0.0)
            names = ["doc_id", "row_key", "item_row", "first_word"]
            result = pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores)], [*names, "score"])
            yield result.filter(pa.array(np.array(scores) >= min_score))

    return run


def _rare(seeds: DataFrame, met: DataFrame) -> DataFrame:
    """The ``seeds`` without those that are much more frequent in ``met`` than the same item's others."""
    counts = met.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(seeds.join(counts, "gram"), "seed-counts")
    usual = counted.groupBy("item_row").agg(F.percentile_approx("n", 0.5).alias("usual"))
    return counted.join(usual, "item_row").where(F.col("n") <= COMMON * F.col("usual")).select("item_row", "gram")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    seed_words: int = SEED_WORDS,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Documents that hold a copy of an item: one row for each document and item.

    ``docs``: ``doc_id``, ``text``. ``items``: ``item_id``, ``text``. Words are
    compared in lower case and without ASCII punctuation. ``score`` is the alignment's score
    as a share of what an exact copy gets; ``first_word`` says where the passage that
    was aligned begins. An item shorter than a seed is found where all its words stand
    in a row. Items and documents without words (null and empty ones too) match
    nothing; rows that repeat match each for itself.
    Also returns ``row_key``, a hash of the document's id and text.
    """
    doc_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (items, "item_id")))
    words = items.select("item_id", F.lower("text").alias("text")).mapInArrow(
        _item_grams(seed_words), f"item_id {item_type}, words array<long>, grams array<long>"
    )
    # Ids may be null or repeat, so items are known by their rows.
    words = stored(words.where(F.size("grams") > 0).withColumn("item_row", F.monotonically_increasing_id()), "items")
    length = F.size("words")
    longest, lengths = words.agg(F.max(length), F.collect_set(F.least(length, F.lit(seed_words)))).first()
    seeds = stored(words.select("item_row", F.explode("grams").alias("gram")).distinct(), "seeds")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.lower("text").alias("text"))
    passages = keyed.mapInArrow(
        _passages(_known(seeds, sketch_bits), lengths or [seed_words], longest or 0),
        f"doc_id {doc_type}, row_key long, first_word long, passage array<long>, seeds array<long>",
    )
    passages = stored(passages.withColumn("passage_id", F.monotonically_increasing_id()), "passages")
    met = passages.select("passage_id", F.explode("seeds").alias("gram"))
    keys = met.join(_rare(seeds, met), "gram").select("passage_id", "item_row").distinct()
    pairs = keys.join(words.select("item_row", "words"), "item_row").join(passages.drop("seeds"), "passage_id")
    scored = pairs.mapInArrow(_score(min_score), f"doc_id {doc_type}, row_key long, item_row long, first_word long, score double")
    best = F.max(F.struct("score", (-F.col("first_word")).alias("place")))
    return (
        scored.groupBy("doc_id", "row_key", "item_row")
        .agg(best.alias("best"))
        .join(words.select("item_row", "item_id"), "item_row")
        .select("doc_id", "item_id", "best.score", (-F.col("best.place")).alias("first_word"), "row_key")
    )


def drop_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which :func:`find_leaks` finds no item, with all their columns."""
    found = find_leaks(docs, items, **options).select(F.col("row_key").alias("__leak")).distinct()
    return docs.join(found, F.xxhash64("doc_id", "text") == F.col("__leak"), "left_anti")
