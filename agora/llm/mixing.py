"""Mix documents of several sources in given proportions of their words.

Each source gets a target number of words; its documents are taken in a random
but repeatable order until the target is met, starting over when the source is
smaller than its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.prefix import hash_order, running_totals, stored, top_bits
from agora.llm.textbatch import word_counts

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
STRETCH = 64


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names[:-1]
        counts = pa.array(word_counts(batch.column(len(names))), pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], [*names, "size"])


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS
) -> DataFrame:
    """Add each source's ``target`` number of words.

    ``sources``: one row per ``source`` with its ``source_size``. Sources sorted
    by name, null last, take the weights in turn and share out the total size by
    them. No target exceeds ``most_epochs`` times its source; what is over goes
    to the others by weight. Sources reach that limit in the order of limit per
    weight, so running sums in that order tell which do, without iterating.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sources.withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, weights)), turn + 1),
            "limit": most_epochs * F.col("source_size"),
        }
    ).withColumn("per_weight", F.col("limit") / F.col("weight"))
    upwards = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(upwards) - F.col("limit"))
    weight_left = F.sum("weight").over(everything) - (F.sum("weight").over(upwards) - F.col("weight"))
    judged = limited.withColumns({"left": left, "share": left / weight_left})
    judged = judged.withColumn("full", F.col("per_weight") <= F.col("share"))
    rate = F.min(F.when(~F.col("full"), F.struct("per_weight", "share"))).over(everything)["share"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(rate * F.col("weight")).cast("double")
    return judged.select("source", "source_size", target.alias("target"))


def _closers(cut: DataFrame, gaps: DataFrame) -> DataFrame:
    """The documents that fill the gap a long document left at the end of a source's cut.

    Looks only at a stretch of ``STRETCH`` gaps behind the cut, so the rows of a
    source stay few: those that fit are taken in order, then the one that comes
    nearest to what is still missing.
    """
    in_turn = Window.partitionBy("source_key").orderBy("before")
    behind = (
        cut.where("not extra and size > 0")
        .join(gaps, "source_key")
        .where((F.col("size") < 2 * F.col("gap")) & (F.col("before") < F.col("rest") + STRETCH * F.col("gap")))
        .withColumn("small", F.when(F.col("size") <= F.col("gap"), F.col("size")).otherwise(0))
        .withColumn("filled", F.sum("small").over(in_turn))
        .withColumn("fits", (F.col("small") > 0) & (F.col("filled") <= F.col("gap")))
    )
    source = Window.partitionBy("source_key")
    left = F.col("gap") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))).over(source), F.lit(0))
    behind = behind.withColumn("left", left).withColumn("miss", F.abs(F.col("left") - F.col("size")))
    last = F.min(F.when(~F.col("fits") & (F.col("miss") < F.col("left")), F.struct("miss", "before"))).over(source)
    return (
        behind.withColumn("last", last["before"])
        .where(F.col("fits") | (F.col("before") == F.col("last")))
        .select("source_key", "before", "size", F.lit(True).alias("closes"))
    )


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    ``docs``: ``doc_id``, ``source``, ``text``; other columns are not read. Size
    is the number of words (null and empty texts: 0). Each source gives as many
    whole epochs as fit its target, then its first documents in random order up
    to the rest of the target, then the next ones that close the gap. Null is a source like any other; rows that repeat are documents of
    their own. A source without words is taken once. Returns ``doc_id``,
    ``row_key`` (of id, source and text), ``source``, ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken`` (size times copies).
    """
    slim = docs.select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("row_key"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, row_key long, size long"
    rows = stored(slim.mapInArrow(_count_words, schema), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs).withColumn(
        "epochs",
        F.when(F.col("source_size") == 0, 1).otherwise(F.floor(F.col("target") / F.col("source_size"))),
    )
    # A source is joined by number, since null never equals null.
    named = F.xxhash64(F.col("source").isNull(), "source").alias("source_key")
    targets = stored(
        targets.select("*", named, (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")),
        "targets",
    )
    order = hash_order("doc_id", "row_key", seed=seed)
    ordered = rows.select("*", named, order.alias("row_order")).withColumn(
        "row_slice", top_bits(F.col("row_order"), 10)
    )
    placed = stored(
        running_totals(ordered, ["source_key"], ["row_slice"], ["row_order", "doc_id", "row_key"], {"before": "size"}),
        "ordered",
    ).join(targets.drop("source"), "source_key")
    fits = (F.col("size") > 0) & (F.col("before") + F.col("size") <= F.col("rest"))
    cut = placed.withColumn("extra", fits)
    gaps = cut.groupBy("source_key").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))).alias("gap")
    )
    extra = F.col("extra") | F.col("closes").isNotNull()
    cut = cut.join(_closers(cut, gaps), ["source_key", "before", "size"], "left")
    return (
        cut.withColumn("copies", (F.col("epochs") + extra.cast("int")).cast("int")).select(
            "doc_id",
            "row_key",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as it is taken.

    Takes the options of :func:`plan_mix`. Rows equal in id, source and text are
    one document here, which takes the largest number of copies planned for them.
    """
    copies = plan_mix(docs, **options).groupBy(F.col("row_key").alias("__taken")).agg(F.max("copies").alias("__copies"))
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "source", "text"))
    taken = keyed.join(copies.where("__copies > 0"), F.col("__key") == F.col("__taken"))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
