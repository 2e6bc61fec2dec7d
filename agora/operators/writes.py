"""Batch writes to a table: inserts with new ids, updates by id, mixed saves.

Tables are immutable Parquet snapshots, so every write returns the table's
next state as a DataFrame; :func:`agora.sources.storage.write_snapshot`
persists it to a new folder. Row-at-a-time inserts and updates become one
join and one union over the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ids import with_sequential_ids


def next_id(table: DataFrame) -> int:
    """The first free id: max(id) + 1, or 1 for an empty table (one scalar)."""
    top = table.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def insert_rows(table: DataFrame, rows: DataFrame, order: list[Column | str]) -> DataFrame:
    """Append ``rows`` (without ids) numbered max(id) + 1, + 2, ... in ``order``.

    ``order`` must be a total order of the batch so the ids are
    reproducible. Missing columns are NULL.
    """
    numbered = with_sequential_ids(rows, order, next_id(table))
    cols = table.columns
    return table.unionByName(
        numbered.select(
            *[
                numbered[c].cast(table.schema[c].dataType).alias(c)
                if c in numbered.columns
                else F.lit(None).cast(table.schema[c].dataType).alias(c)
                for c in cols
            ]
        )
    )


def latest_per_id(batch: DataFrame, sequence: list[str], values: list[str]) -> DataFrame:
    """For every id, the values of its last row by ``sequence``.

    A grouped max over a (sequence..., values...) struct: reduced map-side, so
    one id edited a million times never lands whole in one task.
    """
    s = F.max(F.struct(*[F.col(c) for c in sequence], *[F.col(c) for c in values])).alias("__last")
    last = batch.where(F.col("id").isNotNull()).groupBy("id").agg(s)
    return last.select("id", *[F.col(f"__last.{c}").alias(c) for c in values])


def update_rows(table: DataFrame, updates: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replace the columns of ``updates`` in rows with a matching id.

    ``updates`` holds one row per id. Ids that match no row change nothing
    and insert nothing; NULL values in an update are written as NULL.
    """
    upd_cols = [c for c in updates.columns if c != "id"]
    u = updates.select(F.col("id").alias("__uid"), *[F.col(c).alias(f"__u_{c}") for c in upd_cols])
    joined = table.join(u, table["id"] == u["__uid"], "left")
    hit = F.col("__uid").isNotNull()
    out = [
        F.when(hit, F.col(f"__u_{c}")).otherwise(table[c]).alias(c) if c in upd_cols else table[c]
        for c in table.columns
    ]
    return joined.select(*out)


def save_rows(
    table: DataFrame,
    batch: DataFrame,
    sequence: list[str],
    values: list[str],
    insert_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply a mixed batch: NULL ids insert, known ids update (last by ``sequence`` wins).

    Not an upsert: a non-NULL id matching no row is ignored. Inserts are
    numbered in ``sequence`` order, which must end with a unique key.
    """
    updated = update_rows(table, latest_per_id(batch, sequence, values))
    extra = insert_columns or {}
    inserts = batch.where(F.col("id").isNull()).select(
        *sequence, *values, *[expr.alias(name) for name, expr in extra.items()]
    )
    return insert_rows(updated, inserts, sequence)


def resolve_by_name(
    batch: DataFrame, users: DataFrame, name_col: str, id_col: str, out_col: str
) -> DataFrame:
    """Fill ``out_col`` with ``id_col`` or else the smallest user id whose
    fname equals ``name_col`` exactly.

    The lookup is reduced to one row per distinct first name before the join,
    so repeated names never multiply batch rows.
    """
    by_name = users.groupBy(F.col("fname").alias("__fname")).agg(F.min("id").alias("__by_name"))
    joined = batch.join(by_name, batch[name_col] == by_name["__fname"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col(id_col), F.col("__by_name"))).drop(
        "__fname", "__by_name"
    )
