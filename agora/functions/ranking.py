"""Top-k rows per group without sending a hot group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int | str,
    rank_col: str = "rank",
    salt_by: list[str] | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows whose rank within ``group`` by ``order`` is at most ``k``.

    ``k`` is a number or the name of a column holding each group's own limit.
    The ranking runs in two steps: first within (group, salt), where the salt
    hashes ``salt_by`` (default: the ordering columns) into ``salt_buckets``
    parts so one huge group is ranked by many tasks; then within the group
    over at most ``k * salt_buckets`` survivors. ``order`` must be total for
    the result to be deterministic.
    """
    limit = F.col(k) if isinstance(k, str) else F.lit(int(k))
    salt_cols = [F.col(c) for c in salt_by] if salt_by else order
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    if isinstance(k, str):
        # The limits come from a join on the group, which leaves all its rows in one task.
        salted = salted.repartition(*group, "__salt")
    first = Window.partitionBy(*group, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= limit)
    second = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(second).cast("int"))
    return ranked.where(F.col(rank_col) <= limit).drop("__salt", "__r")
