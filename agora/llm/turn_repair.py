"""Repair conversations whose turns were lost, repeated, cut short or given a wrong role.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. Turns may be kept, given another role or deleted, and
empty turns may be inserted; the cheapest such edits are found by weighted interval
parsing. The grammar has one symbol for each pair of states, "leads from p to q", and
the rules ``(p, q) -> (p, r) (r, q)``. Every derivation is in some state at each border
between turns, so a span's cheapest derivations are found from one split of it: turns are
joined to spans of two, these to spans of four and so on, and even a conversation that
holds most rows is parsed in parts by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.prefix import stored

#: Cheapest edits for each pair of states: cost, and two letters for each edit (what is done, resulting role).
Cells = dict[tuple[int, int], tuple[int, str]]

ROLES = {"s": "system", "u": "user", "a": "assistant"}
BEGUN, SYSTEM, ASKED, ANSWERED = range(4)
STEPS = {
    (BEGUN, "s"): SYSTEM,
    (BEGUN, "u"): ASKED,
    (SYSTEM, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
LEGAL = {"su", "ua", "au"}
# One letter for each kind of turn: the role (o: any other), in three states.
SOUND, CUT, WORTHLESS = "suao", "SUAO", "1234"
BLOCK = 64
BLANK = r"^[\x20\x09-\x0D]*$"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*$"


def _better(cells: Cells, key: tuple[int, int], cost: int, edits: str) -> None:
    if key not in cells or (cost, edits) < cells[key]:
        cells[key] = (cost, edits)


def _join(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    both: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                _better(both, (p, q), cost + more, edits + rest)
    return both


def _insertions() -> Cells:
    """What can be inserted where no turn is: the closure of single insertions."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    for (p, role), q in STEPS.items():
        if role != "s":
            cells[p, q] = (INSERT, "I" + role)
    while (wider := _join(cells, cells)) != cells:
        cells = wider
    return cells


INSERTED = _insertions()


def _turn_cells(kind: str) -> Cells:
    """The cells of one turn, with insertions around it."""
    cells: Cells = {(p, p): (DELETE, "D-") for p in range(4)}
    if kind not in WORTHLESS:
        extra = TRUNCATED if kind in CUT else 0
        for (p, role), q in STEPS.items():
            if role == kind.lower():
                _better(cells, (p, q), extra, "K" + role)
            elif role != "s":
                _better(cells, (p, q), extra + REROLE, "R" + role)
    return _join(_join(INSERTED, cells), INSERTED)


def _pairwise(spans: list, join: Callable) -> object:
    """Join neighbours, then neighbours among the results, until one span is left."""
    while len(spans) > 1:
        spans = [join(*spans[k : k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


def _role(kind: str) -> str:
    return SOUND[(SOUND + CUT + WORTHLESS).index(kind) % 4]


@lru_cache(maxsize=50_000)
def _parse(kinds: str) -> tuple[str, str, int, Cells]:
    """First role, last role, illegal neighbours and cells of a short run of turns."""
    roles = "".join(map(_role, kinds))
    illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
    return roles[0], roles[-1], illegal, _pairwise([_turn_cells(k) for k in kinds], _join)


def _join_spans(left: tuple, right: tuple) -> tuple:
    border = left[1] + right[0] not in LEGAL
    return left[0], right[1], left[2] + right[2] + border, _join(left[3], right[3])


def _blocks(runs: Iterable[str]) -> Iterator[str]:
    waiting = ""
    for run in runs:
        waiting += run
        while len(waiting) >= BLOCK:
            yield waiting[:BLOCK]
            waiting = waiting[BLOCK:]
    if waiting:
        yield waiting


def _parse_all(runs: Iterable[str]) -> tuple:
    """Like :func:`_parse` for any number of turns, holding few spans at a time."""
    open_spans: list[tuple[int, tuple]] = []
    for block in _blocks(runs):
        size, span = 1, _parse(block)
        while open_spans and open_spans[-1][0] == size:
            span = _join_spans(open_spans.pop()[1], span)
            size *= 2
        open_spans.append((size, span))
    return reduce(lambda right, left: _join_spans(left, right), [s for _, s in reversed(open_spans)])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(schema: str, conv_type: pa.DataType) -> pa.Schema:
    """An Arrow schema from ``name type`` pairs, after the conversation's id."""
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "cells": CELLS}
    return pa.schema([("conv_id", conv_type)] + [(n, types[t]) for n, t in (p.split() for p in schema.split(", "))])


CELLS = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
SPANS = "part int, first string, last string, illegal long, cells cells"
SPANS_SQL = "part int, first string, last string, illegal long, cells array<struct<p int, q int, cost long, edits string>>"


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One span for each conversation in this part of the sorted turns."""

    def spans(first: pa.RecordBatch) -> Iterator[tuple]:
        rows = _rows(b for group in ([first], batches) for b in group)
        for (conv_id, part), turns in groupby(rows, lambda r: r[:2]):
            begin, end, illegal, cells = _parse_all(r[2] * r[3] + r[4] * r[5] for r in turns)
            found = [{"p": p, "q": q, "cost": c, "edits": e} for (p, q), (c, e) in cells.items()]
            yield conv_id, part, begin, end, illegal, found

    for first in batches:
        yield from _batches(spans(first), _arrow(SPANS, first.schema.field(0).type))


def _best_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a conversation's spans and read off its cheapest edits."""

    def best(batch: pa.RecordBatch) -> Iterator[tuple]:
        for conv_id, parts in _rows([batch]):
            spans = [
                (s["first"], s["last"], s["illegal"], {(c["p"], c["q"]): (c["cost"], c["edits"]) for c in s["cells"]})
                for s in parts
            ]
            _, _, illegal, cells = _pairwise(spans, _join_spans)
            yield conv_id, illegal, *min(cells[BEGUN, end] for end in (BEGUN, ANSWERED) if (BEGUN, end) in cells)

    for batch in batches:
        yield from _batches(best(batch), _arrow("illegal long, cost long, edits string", batch.schema.field(0).type))


def _with_keys(turns: DataFrame) -> DataFrame:
    """The columns in use without nulls, and a short key in place of the text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.unhex(F.md5(text)).alias("text_key"),
    )


def find_faults(turns: DataFrame) -> DataFrame:
    """Equal turns as one row each, with how many of them are kept for their text, blank, duplicate and truncated.

    Texts are replaced by ``text_key``, so that little is sorted later on.
    """
    seen = (
        _with_keys(turns)
        .withColumns({"is_blank": F.col("text").rlike(BLANK), "is_cut": ~F.col("text").rlike(ENDS_WELL)})
        .groupBy("conv_id", "turn", "role", "text_key", "is_blank", "is_cut")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("at", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    )
    seen = stored(seen, "turns")
    said = ["conv_id", "role", "text_key"]
    again = seen.groupBy(*said).agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("times")).where("times > 1")
    again = again.select(*(F.col(c).alias(f"first_{c}") for c in said), "first_at")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in said))
    new = F.col("first_at").isNull() | F.col("at").eqNullSafe(F.col("first_at"))
    blank = F.when(F.col("is_blank"), F.col("n")).otherwise(0)
    return (
        seen.join(again, same, "left")
        .withColumn("sound", (~F.col("is_blank") & new).cast("int"))
        .select(
            *("conv_id", "turn", "role", "text_key", "n", "sound"),
            blank.alias("blank"),
            (F.col("n") - blank - F.col("sound")).alias("duplicate"),
            (F.col("sound") * F.col("is_cut").cast("int")).alias("truncated"),
        )
    )


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``conv_id``, ``illegal``, ``cost`` and ``edits`` of each conversation in ``faults`` (see :func:`find_faults`)."""
    role = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    in_order = faults.select(
        "conv_id",
        F.when(F.col("truncated") > 0, F.upper(role)).otherwise(role).alias("kind"),
        "sound",
        F.translate(role, SOUND, WORTHLESS).alias("worthless"),
        (F.col("n") - F.col("sound")).alias("n_worthless"),
        *("turn", "role", "text_key"),
    ).orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text_key")
    conv_type = faults.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", F.spark_partition_id().alias("part"), "kind", "sound", "worthless", "n_worthless"]
    spans = in_order.select(*columns).mapInArrow(_span_rows, f"conv_id {conv_type}, {SPANS_SQL}")
    # A conversation has one span for each task that met it.
    parts = F.array_sort(F.collect_list(F.struct("part", "first", "last", "illegal", "cells")))
    found = spans.groupBy("conv_id").agg(parts.alias("parts"))
    return found.mapInArrow(_best_edits, f"conv_id {conv_type}, illegal long, cost long, edits string")


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply edits: each conversation's come first, then its turns in order."""
    for conv_id, own in groupby(rows, lambda r: r[0]):
        edits, at, place = next(own)[3], 0, 0
        for _, role, text, _ in own:
            while edits[at] == "I":
                yield conv_id, place, ROLES[edits[at + 1]], "", "insert"
                at, place = at + 2, place + 1
            if edits[at] != "D":
                kept = edits[at] == "K"
                yield conv_id, place, role if kept else ROLES[edits[at + 1]], text, "keep" if kept else "rerole"
                place += 1
            at += 2
        for at in range(at, len(edits), 2):
            yield conv_id, place, ROLES[edits[at + 1]], "", "insert"
            place += 1


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        rows = _edited(_rows(b for group in ([first], batches) for b in group))
        yield from _batches(rows, _arrow("place int, role string, text string, edit string", first.schema.field(0).type))


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests(first: pa.RecordBatch) -> Iterator[tuple]:
        for conv_id, turns in groupby(_edited(_rows(b for group in ([first], batches) for b in group)), lambda r: r[0]):
            digest = hashlib.sha256()
            for _, place, role, text, _ in turns:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    for first in batches:
        yield from _batches(digests(first), _arrow("repaired_sha256 string", first.schema.field(0).type))


def _beside_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's edits followed by its turns, in one stretch of a partition."""
    scripts = edits.select("conv_id", "edits", F.lit(0).alias("kind"))
    rows = _with_keys(turns).withColumn("kind", F.lit(1)).unionByName(scripts, allowMissingColumns=True)
    order = ["conv_id", "kind", F.asc_nulls_first("turn"), "role", "text_key"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "edits")


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place``, ``role``, ``text`` and ``edit`` (keep, rerole or insert).

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; other columns are not read.
    Turns go by number (null first), those with equal numbers by role and then in a fixed
    order of their texts. Rows without a ``conv_id`` are one conversation; a null role or
    text is empty. Blank turns and repeats of an earlier turn (role and text) are always
    deleted. A conversation of which nothing is left has no rows. Conversations pass
    through a task turn by turn, so a long one needs no more memory than a short one but
    for its edits, two letters a turn.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    rows = _beside_edits(turns, cheapest_edits(find_faults(turns)))
    return rows.mapInArrow(_edited_rows, f"conv_id {conv_type}, place int, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a checksum of the repaired turns.

    Takes the same rows as :func:`repair`. ``gaps``: turn numbers missing between the
    least and the greatest. ``blank``, ``duplicate``, ``truncated``: turns by their first
    fault. ``illegal``: neighbours whose roles do not follow each other. ``audit``: a
    letter for each edit (Keep, Rerole, Delete, Insert). ``repaired_sha256``: of
    ``role:text`` of the repaired turns, joined by newlines.
    """
    faults = stored(find_faults(turns), "faults")
    edits = stored(cheapest_edits(faults), "edits")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    sums = (F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated"))
    counts = faults.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *sums)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    digests = _beside_edits(turns, edits).mapInArrow(_digest_rows, f"conv_id {conv_type}, repaired_sha256 string")
    audit = F.regexp_replace("edits", "(.).", "$1").alias("audit")
    found = edits.select("conv_id", "illegal", "cost", audit)
    empty = F.sha2(F.lit(""), 256)

    def beside(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        renamed = right.withColumnRenamed("conv_id", "other_id")
        return left.join(renamed, F.col("conv_id").eqNullSafe(F.col("other_id")), how).drop("other_id")

    report = beside(beside(counts, found), digests, "left")
    return report.withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
