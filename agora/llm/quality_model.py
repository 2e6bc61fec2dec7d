"""A text quality classifier: a linear model over n-gram indicators scaled by naive Bayes.

Each distinct byte n-gram of a text is a feature. Its value is the logarithm of how
much more frequent it is among good texts than among bad ones. A linear model with
hinge loss is then fitted to these values by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.prefix import hash_order
from agora.llm.textbatch import mix

GRAM = 4
BITS = 18
LABEL_ROWS = 1_000_000
FIT_ROWS = 8_000
PASSES = 10
COST = 1.0
KEEP_SCORE = 0.7
_PIECE = 1 << 22


def features(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Numbers of the distinct byte n-grams of a text, in no set order.

    ``seen``: scratch space with a cell for each feature. Digits count as equal.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    data = np.where((data >= 48) & (data < 58), np.uint8(48), data)
    found = []
    for at in range(0, max(0, len(data) - GRAM + 1), _PIECE):
        piece = data[at : at + _PIECE + GRAM - 1].astype(np.uint64)
        gram = np.zeros(len(piece) - GRAM + 1, dtype=np.uint64)
        for k in range(GRAM):
            gram = gram << np.uint64(8) | piece[k : k + len(gram)]
        number = (mix(gram) & np.uint64((1 << BITS) - 1)).astype(np.int32)
        place = np.arange(len(number), dtype=np.int32)
        seen[number] = place
        found.append(number[seen[number] == place])
    return np.concatenate(found) if len(found) == 1 else np.unique(np.concatenate(found or [np.zeros(0, np.int32)]))


def new_scratch() -> np.ndarray:
    return np.zeros(1 << BITS, dtype=np.int32)


@dataclass
class Model:
    """``ratios``: value of each feature. ``weights``, ``bias``: the linear model. ``slope``, ``shift``: margin to score."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        values = self.ratios[found]
        size = float(np.sqrt(values @ values))
        return self.bias + (float(values @ self.weights[found]) / size if size else 0.0)

    def score(self, found: np.ndarray) -> float:
        """How likely a text is good, from 0 to 1; a text without n-grams gets what the bias alone says."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -30, 30))))


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with squared hinge loss, by dual coordinate descent over rows of unit length."""
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    order = np.random.default_rng(0)
    values = []
    for row in rows:
        value = ratios[row]
        values.append((value / (np.sqrt(value @ value) or 1.0)).astype(np.float32))
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            row, value, sign = rows[k], values[k], signs[k]
            slack = sign * (value @ weights[row] + bias) - 1 + duals[k] / (2 * COST)
            new = max(duals[k] - slack / (2 + 1 / (2 * COST)), 0.0)
            if new != duals[k]:
                step = (new - duals[k]) * sign
                weights[row] += step * value
                bias += step
                duals[k] = new
    return weights, bias


def fit_scores(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into likelihoods (Newton's method)."""
    many, few = good.sum(), (~good).sum()
    target = np.where(good, (many + 1) / (many + 2), 1 / (few + 2))
    curve = np.array([1.0, np.log((many + 1) / (few + 1))])
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (guess - target) + 1e-3 * curve
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve = curve - step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, seen = np.zeros((2, 1 << BITS), dtype=np.int64), new_scratch()
    rows = np.zeros(2, dtype=np.int64)
    for batch in batches:
        for text, good in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[good, features(text.as_py(), seen)] += 1
            rows[good] += 1
    used = np.flatnonzero(counts.any(axis=0))
    numbers = np.append(used, -1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int32)), *(pa.array(np.append(counts[k, used], rows[k])) for k in (0, 1))],
        ["feature", "bad", "good"],
    )


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, label_rows: int = LABEL_ROWS) -> Model:
    """Fit a model to the texts of ``docs`` that ``labels`` marks (see ``score_quality``).

    The n-gram counts of both classes come from at most about ``label_rows`` labelled
    rows, the linear model from at most about ``fit_rows`` of these, a quarter of which
    turn margins into scores. Both are chosen at random but repeatably. Only ids and
    labels are sent to the tasks, some 40 bytes for each of ``label_rows``; texts stay
    where they are read. With no rows, or rows of one class only, every text gets the
    same score.
    """
    known = training_labels(labels)
    part = min(1.0, label_rows / max(1, known.count()))
    labelled = texts_with_labels(docs, known.where(in_share(part)))
    counted = labelled.select("text", "good").mapInArrow(_count_features, "feature int, bad long, good long")
    totals = counted.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    feature, bad, good = (totals.column(k).to_numpy() for k in range(3))
    counts = np.ones((2, 1 << BITS))
    counts[0, feature[feature >= 0]] += bad[feature >= 0]
    counts[1, feature[feature >= 0]] += good[feature >= 0]
    rows = np.array([bad[feature < 0].sum(), good[feature < 0].sum()], dtype=float)
    if not rows.all():
        shift = 0.0 if not rows.any() else float(np.log((rows[1] + 1) / (rows[0] + 1)))
        return Model(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0, shift)
    ratios = np.log(counts[1] / (rows[1] + 2)) - np.log(counts[0] / (rows[0] + 2))
    chosen = texts_with_labels(docs, known.where(in_share(part * min(1.0, fit_rows / rows.sum()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = new_scratch()
        for batch in batches:
            found = [features(text.as_py(), seen) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), *batch.columns[1:]], ["found", "good", "row_order"]
            )

    sample = chosen.select("text", "good", "row_order").mapInArrow(run, "found array<int>, good int, row_order long").toArrow()
    order = np.argsort(sample.column("row_order").to_numpy(), kind="stable")
    found = [x.values.to_numpy() for x in sample.column("found")]
    found = [found[k] for k in order]
    good = sample.column("good").to_numpy()[order] == 1
    check = np.arange(len(found)) % 4 == 3
    weights, bias = fit_hinge([f for f, c in zip(found, check) if not c], good[~check], ratios)
    model = Model(ratios, weights, bias, 1.0, 0.0)
    model.slope, model.shift = fit_scores(np.array([model.margin(f) for f, c in zip(found, check) if c]), good[check])
    return model


def score_documents(docs: DataFrame, model: Model, columns: list[Column | str]) -> DataFrame:
    """The chosen columns of ``docs`` and the ``score`` of each ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = new_scratch()
        for batch in batches:
            scores = [shared.value.score(features(text.as_py(), seen)) for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names)

    names = [*kept.columns, "score"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", score double"
    return docs.select(*columns, F.col("text").alias("__text")).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from training to measure the model on: a quarter, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """``doc_id``, ``good`` and ``row_order`` of the rows that may be trained on; the lower of differing labels counts."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    return known.select("doc_id", "good", hash_order("doc_id", seed=5).alias("row_order"))


def in_share(share: float) -> Column:
    """The first rows by ``row_order``, about this share of all."""
    return F.col("row_order") <= min(2**63 - 1, int((2 * share - 1) * 2**63))


def texts_with_labels(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``text``, ``good`` and ``row_order`` of the documents in ``known``, whose size is bounded."""
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "good", "row_order")


def score_quality(
    docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, label_rows: int = LABEL_ROWS
) -> DataFrame:
    """Score every document by a model trained on the labelled ones.

    ``docs``: ``doc_id``, ``text``. ``labels``: ``doc_id``, ``quality`` (1 good, 0 bad,
    null unknown). Returns ``doc_id``, ``held_out`` (never trained on), ``score`` (0 to
    1) and ``predicted`` (1 from a score of 0.7 on). Only the text decides a score;
    null and empty texts get a score too. ``fit_rows`` and ``label_rows`` bound the
    rows that the model is trained on (see ``train``); every document is scored.
    """
    model = train(docs, labels, fit_rows, label_rows)
    scored = score_documents(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, label_rows: int = LABEL_ROWS
) -> DataFrame:
    """The documents with a score of 0.7 or more, with all their columns."""
    model = train(docs, labels, fit_rows, label_rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = new_scratch()
        for batch in batches:
            texts = batch.column(place)
            yield batch.filter(pa.array([shared.value.score(features(t.as_py(), seen)) >= KEEP_SCORE for t in texts], pa.bool_()))

    place = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)
