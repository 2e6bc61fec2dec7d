"""Tables that a stream extends by small parts.

Each micro-batch adds one part to each of a job's tables, with the rows that are new or
have changed, and then writes the list of all parts that count. Readers see a batch's
parts once its list is complete, all tables at once; a batch that is repeated after a
restart finds its list and does nothing. So a batch writes in proportion to its changes.
When a table has many parts, the next batch joins them to one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.sources.storage import finished_attempt, write_attempt

MOST_PARTS = 32
BATCH = "in_batch"


class Parts:
    """The tables of one streaming job under ``folder``, as they were after a batch."""

    def __init__(self, spark: SparkSession, folder: str, most_parts: int = MOST_PARTS) -> None:
        self.spark, self.folder, self.most_parts = spark, folder.rstrip("/"), most_parts

    def _list(self, batch_id: int) -> str | None:
        return finished_attempt(self.spark, f"{self.folder}/lists/batch={batch_id}")

    def newest(self) -> int:
        """The last complete batch, or -1. Batches follow each other, so few are looked up."""
        step = 1
        while self._list(step - 1):
            step *= 2
        low, high = step // 2 - 1, step - 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._list(middle) else (low, middle)
        return low

    def folders(self, batch_id: int) -> dict[str, list[str]]:
        """Each table's parts after a batch, oldest first."""
        found: dict[str, list[str]] = {}
        listed = self._list(batch_id) if batch_id >= 0 else None
        if listed:
            for row in self.spark.read.parquet(listed).orderBy("place").collect():
                found.setdefault(row["name"], []).append(row["folder"])
        return found

    def rows(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """All rows of all parts of a table, with the batch that wrote them."""
        schema = f"{schema}, {BATCH} long"
        folders = self.folders(batch_id).get(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch_id: int, new: dict[str, DataFrame], whole: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Add a part to each table in ``new``; ``whole``: what to keep of a table's rows when its parts are joined."""
        before, rows = self.folders(batch_id - 1), []
        for name, part in new.items():
            folders = before.pop(name, [])
            part = part.withColumn(BATCH, F.lit(batch_id).cast("long"))
            if len(folders) >= self.most_parts:
                stored = self.spark.read.schema(part.schema).parquet(*folders)
                part, folders = whole[name](stored.unionByName(part)), []
            folders = [*folders, write_attempt(part, f"{self.folder}/{name}/batch={batch_id}")]
            rows += [(name, k, folder) for k, folder in enumerate(folders)]
        rows += [(name, k, folder) for name, folders in before.items() for k, folder in enumerate(folders)]
        listed = self.spark.createDataFrame(rows, "name string, place int, folder string").coalesce(1)
        write_attempt(listed, f"{self.folder}/lists/batch={batch_id}")


def newest_of_key(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep the rows that the last batch with a key wrote for it."""

    def keep(rows: DataFrame) -> DataFrame:
        last = F.max(BATCH).over(Window.partitionBy(*key))
        return rows.withColumn("last_batch", last).where(F.col(BATCH) == F.col("last_batch")).drop("last_batch")

    return keep


def every_row(rows: DataFrame) -> DataFrame:
    return rows
