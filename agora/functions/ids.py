"""Gap-free sequential ids for new rows, computed in parallel.

A global ``row_number()`` window would pull every row into one task. Here the
rows are range-partitioned on the ordering, sorted within each partition and
checkpointed to shared storage, so the partition layout is fixed. Each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition index in the high bits, row number in the low 33 bits); a running
sum of partition sizes (one small row per partition) turns that into a
global position. The ordering must be total (end it with a unique key), so
the ids do not depend on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.storage import checkpoint

_ROW_BITS = 33


def with_sequential_ids(
    df: DataFrame, order: list[Column | str], first_id: int | Column, id_col: str = "id"
) -> DataFrame:
    """Add ``id_col`` = first_id, first_id + 1, ... following ``order``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    fixed = checkpoint(
        ordered.withColumn("__pid", F.spark_partition_id()).withColumn(
            "__pos", F.monotonically_increasing_id()
        )
    )
    sizes = fixed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = fixed.join(F.broadcast(before), "__pid")
    within = F.col("__pos") - F.shiftleft(F.col("__pid").cast("bigint"), _ROW_BITS)
    start = first_id if isinstance(first_id, Column) else F.lit(int(first_id))
    new_id = (start + F.col("__offset") + within).cast("bigint")
    return joined.withColumn(id_col, new_id).drop("__pid", "__pos", "__offset")
