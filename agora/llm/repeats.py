"""Remove passages that occur more than once in a corpus.

Every run of ``window`` words that also starts somewhere else is removed with
all its occurrences. Two passes over the texts find them. The first fills a
count-min sketch; the second sends only windows that the sketch can't rule out
to be grouped exactly.

Neighbouring windows are nearly the same words, so the sketch does not count each
one. Every window is counted under its anchor: the word sequence of half its
length inside it that has the smallest hash. Windows that are equal have equal
anchors, so a window occurs no more often than its anchor was counted, and about
one anchor stands for a dozen windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.sketch import build_sketch, reached
from agora.llm.textbatch import Block, blocks, mix, ngram_hashes, sliding

WINDOW = 35
SKETCH_BITS = 27


def _windows(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, hashes of anchor-length sequences, each window's smallest one, and if it lies in one document."""
    words = block.hashes()
    grams = ngram_hashes(words, _anchor_words(window))
    if len(words) < window:
        return words, grams, np.zeros(0, np.uint64), np.zeros(0, bool)
    lowest = sliding(np.minimum, grams, window - _anchor_words(window) + 1)
    return words, grams, lowest, block.room()[: len(lowest)] >= window


def _anchor_words(window: int) -> int:
    return max(1, window // 2)


def _anchor_hashes(window: int):
    """The hash of each place that is the anchor of some window, once for each place."""
    span = window - _anchor_words(window) + 1

    def run(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(texts):
            _, grams, lowest, inside = _windows(block, window)
            if len(lowest):
                around = np.pad(np.where(inside, lowest, np.uint64(0)), span - 1)
                yield grams[grams == sliding(np.maximum, around, span)]

    return run


_FOUND = "high long, low int, places int, row_key long, first int, length int"


def _candidates(batch: pa.RecordBatch, sketch: np.ndarray, window: int) -> pa.RecordBatch | None:
    """The windows of a batch of documents that may occur elsewhere.

    A window that occurs once in the batch is sent with its place. One that occurs
    more often needs no test: its places are sent as runs that count as found, and
    the window itself only once, for other batches. So a passage in very many
    documents costs one row for each batch.
    """
    highs, lows, docs, firsts = [], [], [], []
    for block in blocks(batch.column(1)):
        words, _, lowest, inside = _windows(block, window)
        at = np.flatnonzero(inside)
        at = at[reached(sketch, lowest[at])]
        if len(at):
            whole = ngram_hashes(words, window)[at]
            again = ngram_hashes(words ^ np.uint64(0x5555555555555555), window)[at]
            doc = np.searchsorted(block.words, at, "right") - 1
            highs.append(whole)
            lows.append(again.astype(np.uint32).view(np.int32))
            docs.append(doc + block.first)
            firsts.append(at - block.words[doc])
    if not highs:
        return None
    high, low, doc, first = map(np.concatenate, (highs, lows, docs, firsts))
    keys = batch.column(0).to_numpy(zero_copy_only=False)[doc]
    _, index, inverse, counts = np.unique(high, return_index=True, return_inverse=True, return_counts=True)
    often = counts[inverse] > 1
    once = ~often
    at = np.flatnonzero(often)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (doc[at[1:]] != doc[at[:-1]]) | (first[at[1:]] != first[at[:-1]] + 1)
    runs = at[new]
    lengths = np.diff(np.append(np.flatnonzero(new), len(at)))
    seen = index[counts > 1]
    spread = mix(keys[runs].view(np.uint64) + first[runs].astype(np.uint64))
    n, r, s = int(once.sum()), len(runs), len(seen)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([high[once], spread, high[seen]]).view(np.int64)),
            pa.array(np.concatenate([low[once], np.zeros(r, np.int32), low[seen]])),
            pa.array(np.repeat(np.array([1, 2, 2], np.int32), [n, r, s])),
            pa.array(np.concatenate([keys[once], keys[runs], np.zeros(s, np.int64)])),
            pa.array(np.concatenate([first[once], first[runs], np.zeros(s, np.int64)]).astype(np.int32)),
            pa.array(np.concatenate([np.ones(n, np.int32), lengths, np.zeros(s, np.int32)]).astype(np.int32)),
        ],
        ["high", "low", "places", "row_key", "first", "length"],
    )


def repeated_windows(docs: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Runs of repeated windows: ``row_key``, ``first`` word of the first window, ``length`` in windows.

    ``docs``: ``row_key`` (long, not null) and ``text``. The sketch takes
    ``2^sketch_bits / 4`` bytes on the driver and in each worker. More bits let
    fewer unrepeated windows through to the exact grouping; the result is the same.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(build_sketch(docs, _anchor_hashes(window), sketch_bits, 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _candidates(batch, sketch.value, window)
            if found is not None:
                yield found

    sent = docs.select("row_key", "text").mapInArrow(run, _FOUND)
    same = Window.partitionBy("high", "low")
    return (
        sent.withColumn("places", F.sum("places").over(same))
        .where("places > 1 and length > 0")
        .select("row_key", "first", "length")
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Each document without the words that repeated windows cover.

    ``docs``: ``doc_id`` and ``text``; other columns are not read. Words are runs
    of characters other than ASCII white space and are compared as they are.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by one space. Null and empty texts have no words; a text shorter than a
    window stays whole; rows that repeat are repeats of each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    runs = (
        repeated_windows(keyed, window, sketch_bits)
        .groupBy("row_key")
        .agg(F.collect_list(F.shiftleft(F.col("first").cast("long"), 32) + F.col("length")).alias("runs"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if found.is_valid:
                    packed = found.values.to_numpy(zero_copy_only=False)
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, packed >> 32, 1)
                    np.add.at(edges, (packed >> 32) + (packed & 0xFFFFFFFF) - 1 + window, -1)
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(runs, "row_key", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, text string")
    )
