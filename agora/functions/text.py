"""Text checks and name normalization.

White space means the Unicode White_Space property; the checks use Java's
``\\p{IsWhite_Space}`` class, so they run inside the JVM. Unicode
normalization and full case folding have no Spark SQL function, so names with
other than ASCII characters go to pandas UDFs; all others need none.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WS = r"\p{IsWhite_Space}"

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_blank(c: Column) -> Column:
    """Empty or only white space."""
    return c.rlike(f"\\A{WS}*\\z")


def has_outer_space(c: Column) -> Column:
    """Starts or ends with white space."""
    return c.rlike(f"\\A{WS}|{WS}\\z")


def code_points(c: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(c)


def fold_name(value: str | None) -> str | None:
    """NFC, then outer white space removed, then full Unicode case folding."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip(WHITE_SPACE).casefold()


# The pandas UDF bodies are nested functions made by factories, so they are
# shipped to executors by value and need no import of this package there.
def _make_nfc_check():
    def check(s: pd.Series) -> pd.Series:
        import unicodedata as ud

        return s.map(lambda x: ud.is_normalized("NFC", x), na_action="ignore").astype("boolean")

    return check


def _make_fold(ws: str):
    def fold(s: pd.Series) -> pd.Series:
        import unicodedata as ud

        return s.map(lambda x: ud.normalize("NFC", x).strip(ws).casefold(), na_action="ignore")

    return fold


def _beyond_ascii(c: Column) -> Column:
    """The value if it holds a character outside ASCII, else NULL."""
    return F.when(c.rlike(r"[^\x00-\x7F]"), c)


def is_nfc(c: Column | str) -> Column:
    """Whether each value equals its Unicode NFC form (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    checked = F.pandas_udf(_make_nfc_check(), T.BooleanType())(_beyond_ascii(c))
    return F.coalesce(checked, c.isNotNull() | F.lit(None).cast("boolean"))


def folded_name(c: Column | str) -> Column:
    """:func:`fold_name` as a column."""
    c = F.col(c) if isinstance(c, str) else c
    folded = F.pandas_udf(_make_fold(WHITE_SPACE), T.StringType())(_beyond_ascii(c))
    return F.coalesce(folded, F.lower(F.btrim(c, F.lit("\t\n\x0b\x0c\r "))))


def words(c: Column | str) -> Column:
    """The words of a text in order: its runs of letters, marks and numbers, whatever their case."""
    return F.regexp_extract_all(folded_name(c), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)
