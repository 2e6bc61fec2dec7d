"""Column helpers shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone.

    Works on the microseconds since the epoch, so a session set to another
    zone still buckets by UTC days.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def month_index(day: Column) -> Column:
    """Months since year 0, so month differences are plain subtraction."""
    return F.year(day) * 12 + F.month(day) - 1


KeySet = None | int | str | Iterable | DataFrame


def restrict(df: DataFrame, column: str, keys: KeySet) -> DataFrame:
    """Keep rows whose ``column`` is in ``keys``.

    ``keys`` may be None (every row), a scalar, a collection of values, or a
    one-column DataFrame. Literal key sets become an ``IN`` filter that Spark
    pushes into the Parquet scan; a DataFrame of keys becomes a left-semi
    join, so repeating a key never repeats a row.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        (kcol,) = keys.columns
        k = keys.select(F.col(kcol).alias("__key"))
        return df.join(k, df[column] == k["__key"], "left_semi")
    if isinstance(keys, (str, bytes)) or not isinstance(keys, Iterable):
        keys = [keys]
    values = [k for k in dict.fromkeys(keys) if k is not None]
    if not values:
        return df.limit(0)
    return df.where(F.col(column).isin(values))


def ranked_top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column first.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own best ``n`` and only those reach the final merge, so the ranking
    never sorts the whole input. The rank window then runs over ``n`` rows.
    ``n = 0`` gives no rows; a negative ``n`` raises.
    """
    if n is None or int(n) < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    top = df.orderBy(*order).limit(int(n))
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *df.columns)
