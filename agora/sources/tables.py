"""Reading forum tables.

A forum is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files). Snapshots
written by this library use the same layout, so a snapshot set reads back
with :meth:`Forum.read`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from agora.sources.schemas import PRIMARY_KEYS, SCHEMAS, same_logical_type


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(stored: DataFrame, name: str) -> None:
    """Fail when the stored columns differ in name, order or type from the declaration."""
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType) for f in stored.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    names_ok = [g[0] for g in got] == [w[0] for w in want]
    types_ok = names_ok and all(same_logical_type(g[1], w[1]) for g, w in zip(got, want))
    if not types_ok:
        raise SchemaMismatch(
            f"table {name}: stored columns {[(n, t.simpleString()) for n, t in got]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in want]}"
        )


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``validate`` the Parquet footer schema is compared first (a metadata
    read, no data scan) and a mismatch raises :class:`SchemaMismatch`.
    """
    path = table_path(root, name)
    if validate:
        check_schema(spark.read.parquet(path), name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def clustered_by_key(df: DataFrame, key: str = "id", dedupe: bool = True) -> DataFrame:
    """Rows range-partitioned and sorted by ``key``, copies removed.

    Copies are removed first by a hash shuffle whose map-side partial
    aggregation collapses even an id copied millions of times; the unique
    keys are then range-partitioned, so files written from the result hold
    disjoint, sorted key ranges whose Parquet statistics let key lookups skip
    row groups.
    """
    if dedupe:
        df = distinct_rows(df, key)
    return df.repartitionByRange(key).sortWithinPartitions(key)


def distinct_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key value.

    Rows repeating a key are exact copies, so any one of them stands for all.
    The shuffle is on the key itself, whose values are near-unique, so it
    spreads evenly whatever the skew of other columns.
    """
    return df.dropDuplicates([key])


@dataclass
class Forum:
    """The forum tables as lazily read DataFrames.

    ``deduplicated`` marks tables already holding one row per key (such as an
    ingested snapshot); operators then skip the copy-removing shuffle.
    """

    spark: SparkSession
    root: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    deduplicated: bool = False

    @classmethod
    def read(cls, spark: SparkSession, root: str, deduplicated: bool = False) -> "Forum":
        return cls(spark=spark, root=root, deduplicated=deduplicated)

    @classmethod
    def of(cls, spark: SparkSession, deduplicated: bool = False, **tables: DataFrame) -> "Forum":
        return cls(spark=spark, root=None, tables=dict(tables), deduplicated=deduplicated)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            if self.root is None:
                raise KeyError(f"forum has no table {name}")
            self.tables[name] = read_table(self.spark, self.root, name)
        return self.tables[name]

    def distinct(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with copies removed (one row per key).

        ``where`` is applied before copies are removed: copies are identical
        rows, so the result is the same, and the filter reaches the scan.
        """
        df = self.table(name)
        if where is not None:
            df = df.where(where)
        if self.deduplicated or name in ("users", "questions"):
            return df
        return distinct_rows(df, PRIMARY_KEYS[name])

    # Short names for the five forum tables as stored.
    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @property
    def replies(self) -> DataFrame:
        return self.table("replies")

    @property
    def follows(self) -> DataFrame:
        return self.table("question_followers")

    @property
    def likes(self) -> DataFrame:
        return self.table("question_likes")
