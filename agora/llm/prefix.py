"""Running totals over tables too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.storage import stored_table


def hash_order(*cols: str, seed: int = 0) -> Column:
    """A repeatable random order: rows spread evenly over all 64-bit values."""
    return F.xxhash64(F.lit(seed), *cols)


def top_bits(order: Column, bits: int) -> Column:
    """The leading bits of a 64-bit order: equal ranges, numbered upwards."""
    return F.shiftright(order, 64 - bits).cast("int")


def running_totals(
    df: DataFrame, keys: list[str], slices: list[str], order: list[str], values: dict[str, str]
) -> DataFrame:
    """Add, for each row, the sums over the rows before it with the same ``keys``.

    Rows are ordered by ``slices``, then ``order``. ``values`` maps each new
    column to the column it adds up. The slices cut a key's rows into sorted
    ranges: the sums of whole slices are few and are added up first, then each
    slice is sorted by itself, so even a key that holds most rows is spread over
    many tasks. Keys and slices must not be null.
    """
    parts = keys + slices
    totals = df.groupBy(*parts).agg(*(F.sum(v).alias(f"__{k}") for k, v in values.items()))
    earlier = Window.partitionBy(*keys).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, *(F.coalesce(F.sum(f"__{k}").over(earlier), F.lit(0)).alias(f"__{k}") for k in values)
    )
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(offsets, parts)
    return joined.select(
        *df.columns,
        *((F.col(f"__{k}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(k) for k, v in values.items()),
    )


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Keep an intermediate result in shared storage, so that each later use reads the same rows."""
    return stored_table(df, f"llm-{kind}")
