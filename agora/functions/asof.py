"""As-of lookups: the latest state of a thing at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.columns import utc_day


def greatest_until(events: DataFrame, marks: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add to each event the greatest ``value`` of its key's marks that are not later than it, or null.

    ``events`` and ``marks`` share ``key`` and ``time`` (not null in ``marks``). Both are
    sorted together once, and the greatest value so far is carried along. Each key is cut
    into days, and a day takes over what all earlier ones ended with, so a key with most
    events is spread over many tasks.
    """
    columns = events.columns
    both = events.withColumn("__event", F.lit(1)).unionByName(
        marks.select(key, time, value, F.lit(0).alias("__event")), allowMissingColumns=True
    )
    both = both.withColumn("__day", utc_day(time))
    days = marks.select(key, utc_day(time).alias("__since"), value).groupBy(key, "__since").agg(F.max(value).alias("__top"))
    until = Window.partitionBy(key).orderBy("__since")
    # The days on which a key changes are few; each holds until the next one.
    days = days.select(
        key, "__since", F.max("__top").over(until).alias("__before"), F.lead("__since").over(until).alias("__next")
    )
    active = both.where("__event = 1").groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__n")).drop("__n")
    carried = active.join(days, key).where((F.col("__since") < F.col("__day")) & (F.col("__next").isNull() | (F.col("__next") >= F.col("__day"))))
    in_turn = Window.partitionBy(key, "__day").orderBy(time, "__event").rowsBetween(Window.unboundedPreceding, 0)
    own = both.withColumn(value, F.max(value).over(in_turn)).where("__event = 1")
    found = own.join(carried.select(key, "__day", "__before"), [key, "__day"], "left")
    return found.select(*columns, F.greatest(value, "__before").alias(value))
