"""Erase users from stored forum tables by rewriting only the files that hold their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.erasure import dependent_rows
from agora.operators.quality import orphan_rows
from agora.sources.schemas import SCHEMAS
from agora.sources.storage import data_files, fresh_folder, stored_table, write_snapshot
from agora.sources.tables import Forum


def _read(spark: SparkSession, table: str, files: list[str]) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[table])
    return reader.parquet(*files) if files else spark.createDataFrame([], SCHEMAS[table])


def read_remaining(spark: SparkSession, out: str) -> Forum:
    """The forum that :func:`erase_users` left, from its list of files."""
    files: dict[str, list[str]] = {}
    for row in spark.read.parquet(f"{out.rstrip('/')}/files").collect():
        files.setdefault(row["table_name"], []).append(row["file"])
    return Forum.of(spark, **{t: _read(spark, t, files.get(t, [])) for t in SCHEMAS if not t.endswith("_saves")})


def erase_users(spark: SparkSession, path: str | Forum, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Erase the users whose ``id`` is in ``requests``, with all that depends on them.

    Files without erased rows stay as they are; the other rows of the rest go to new
    files under the new folder ``out``. The list of the files that now make up the five
    tables is written last, after an audit that no reference dangles that did not
    before, so readers (:func:`read_remaining`) see all tables before or all after.
    The old files that the list leaves out are the caller's to delete.
    Returns ``table_name`` and ``row_id`` of every erased row.
    """
    forum = path if isinstance(path, Forum) else Forum.read(spark, path)
    out = (out or fresh_folder(spark, "erase_users")).rstrip("/")
    listed, kept, erased = [], {}, []
    for table, ids in dependent_rows(forum, requests).items():
        ids = stored_table(ids, "erased")
        placed = forum.table(table).select("id", "_metadata.file_path")
        hit = data_files(placed.join(ids, "id", "left_semi"))
        files = sorted(data_files(placed) - hit)
        if hit:
            _read(spark, table, sorted(hit)).join(ids, "id", "left_anti").write.parquet(f"{out}/{table}")
            files.append(f"{out}/{table}")
        listed += [(table, f) for f in files]
        kept[table] = _read(spark, table, files)
        erased.append(ids.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id")))
    new = orphan_rows(Forum.of(spark, **kept)).join(orphan_rows(forum), ["table_name", "row_id", "column_name"], "left_anti")
    if not new.isEmpty():
        raise ValueError(f"rows would refer to erased ones, such as {new.first()}")
    report = write_snapshot(reduce(DataFrame.unionByName, erased), f"{out}/erased")
    write_snapshot(spark.createDataFrame(listed, "table_name string, file string").coalesce(1), f"{out}/files")
    return report
