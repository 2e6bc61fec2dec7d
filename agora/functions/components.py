"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.storage import stored_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node it reaches) for every node of ``links``.

    ``links``: ``a``, ``b`` (long, not null, different). Each round ties every
    node and its larger neighbours to the smallest node around it, then does the
    same among the smaller neighbours, until only links to roots are left. The
    number of rounds grows with the logarithm of the longest path, and no node's
    neighbours are ever gathered into one row.
    """
    links = stored_table(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored_table(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        small = stored_table(small, "links")
        # Only stars are left when no node is both tied to another and tied to by one.
        tied = small.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        if small.join(tied.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and tied.where("n > 1").isEmpty():
            break
        links = small
    roots = small.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return small.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
