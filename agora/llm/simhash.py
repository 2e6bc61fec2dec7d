"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Documents whose 64-bit fingerprints differ in few bits are linked. To find such
pairs without comparing all, each fingerprint is split into segments: if two
differ in at most ``max_bits`` bits, at least one segment differs in at most
``max_bits // segments``. Each fingerprint looks up the small ball of values
around each of its segments, and the pairs found are checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agora.functions.components import components
from agora.llm.prefix import stored

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
_PIECE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half its shingles' hashes.

    Letters A-Z count as lower case; a text with fewer words than a shingle is
    one shingle, and one without words (or null) has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    count = max(1, len(parts) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _PIECE):
        piece = parts[at : min(at + _PIECE, count) + words - 1]
        shingles = zip(*(piece[k:] for k in range(words))) if len(parts) > words else [parts]
        hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def _ball(width: int, radius: int) -> list[int]:
    """Every way to flip at most ``radius`` of ``width`` bits."""
    return [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)]


def close_pairs(values: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in ``bits`` that differ in at most ``max_bits`` bits."""
    if 64 % segments:
        raise ValueError("segments must divide 64")
    width = 64 // segments
    mask = (1 << width) - 1
    parts = F.array(
        *(
            F.struct(
                F.lit(k).alias("segment"),
                F.shiftrightunsigned("bits", k * width).bitwiseAND(F.lit(mask)).alias("value"),
            )
            for k in range(segments)
        )
    )
    table = values.select(F.col("bits").alias("b"), F.inline(parts))
    ball = F.array(*(F.lit(x).cast("long") for x in _ball(width, max_bits // segments)))
    probes = (
        values.select(F.col("bits").alias("a"), F.inline(parts))
        .select("a", "segment", "value", F.explode(ball).alias("flip"))
        .select("a", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table.hint("merge"), ["segment", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents linked by fingerprints at most ``max_bits`` bits apart.

    ``docs``: ``doc_id`` and ``text``; other columns are not read. Returns for
    each row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that can be reached over links, its own
    included (null if none in the group has one). Only distinct fingerprints are
    compared, so copies of a text cost nothing however many there are. Null and
    empty texts share fingerprint 0 and are linked like any others.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    values = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("least")), "values")
    pairs = stored(close_pairs(values.select("bits"), max_bits), "pairs")
    groups = values.join(components(pairs).withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    All columns are kept. Rows are told apart by doc_id and text, so different texts
    under one doc_id, or without any, each count for themselves.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = near_duplicates(keyed.select(place.alias("doc_id"), "text"), words, max_bits)
    first = groups.select(F.col("component_id.row").alias("__row")).distinct()
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
