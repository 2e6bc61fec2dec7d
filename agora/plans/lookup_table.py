"""Likes stored once, for quick lookups by user and by question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.schemas import SCHEMAS
from agora.sources.storage import fresh_folder
from agora.sources.tables import Forum

RANGES = 16


def _range(likes: DataFrame, key: str) -> Column:
    """Which of RANGES ranges with about as many likes each an id falls in."""
    cuts = likes.approxQuantile(key, [k / RANGES for k in range(1, RANGES)], 0.002)
    bounds = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))).cast("array<bigint>")
    return F.size(F.filter(bounds, lambda b: b < F.col(key)))


def likes_lookup_table(spark: SparkSession, path: str | Forum, out: str | None = None) -> DataFrame:
    """Write the likes to the new folder ``out`` as a grid of user ranges by question ranges.

    Each file lies in one cell of the grid. The least and greatest ids that Parquet keeps
    for it tell a reader which files may hold a user (one row of cells) or a question (one
    column). Ranges hold about as many likes each, and large cells are spread over tasks.
    Returns the stored likes, one row per id.
    """
    forum = path if isinstance(path, Forum) else Forum.read(spark, path)
    out = out or fresh_folder(spark, "likes_lookup_table")
    cells = {"user_range": _range(forum.likes, "user_id"), "question_range": _range(forum.likes, "question_id")}
    placed = forum.distinct("question_likes").withColumns(cells).hint("rebalance", *(F.col(c) for c in cells))
    placed.sortWithinPartitions(*cells, "user_id", "question_id").write.partitionBy(*cells).parquet(out)
    return spark.read.parquet(out).select(*SCHEMAS["question_likes"].names)


LIKES_LOOKUP_TABLE_SQL = "SELECT DISTINCT * FROM question_likes"
