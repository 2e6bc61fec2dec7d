"""Write the forum so that a database that enforces its declarations can load it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.consistency import rejected_rows
from agora.operators.quality import check_foreign_keys, check_lengths, check_not_null, check_primary_keys
from agora.sources.storage import fresh_folder, write_snapshot
from agora.sources.tables import Forum, table_path


def consistent_forum_snapshot(spark: SparkSession, path: str | Forum, out: str | None = None) -> DataFrame:
    """Write the rows that fit together to the new folder ``out``, and the others with their reason.

    The five tables (one row per id) can be read with ``Forum.read(spark, out,
    deduplicated=True)``. They are audited as stored; the rejected rows are written to
    ``rejected`` only if no audit finds anything, so a folder that has them is sound.
    Returns ``table_name``, ``row_id`` and ``reason`` of the rejected rows.
    """
    forum = path if isinstance(path, Forum) else Forum.read(spark, path)
    out = (out or fresh_folder(spark, "consistent_forum")).rstrip("/")
    rejected = rejected_rows(forum)
    for table, rows in rejected.items():
        write_snapshot(forum.distinct(table).join(rows, "id", "left_anti"), table_path(out, table))
    stored = Forum.read(spark, out, deduplicated=True)
    audits = (check_primary_keys(stored), check_not_null(stored), check_foreign_keys(stored), check_lengths(stored))
    found = reduce(DataFrame.unionByName, audits).where("violations > 0").collect()
    if found:
        raise ValueError(f"the remaining rows still break declarations: {found}")
    named = (rows.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"), "reason") for t, rows in rejected.items())
    return write_snapshot(reduce(DataFrame.unionByName, named), f"{out}/rejected")
