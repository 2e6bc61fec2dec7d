"""Key and equality lookups over the forum tables.

Each lookup answers for a whole set of keys at once: literal key sets become
an ``IN`` filter pushed into the Parquet scan (row groups whose statistics
exclude every key are skipped), and a DataFrame of keys becomes a semi join.
Filters run before copies are removed, so the copy-removing shuffle only
moves matching rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.columns import KeySet, restrict
from agora.sources.schemas import PRIMARY_KEYS, SCHEMAS
from agora.sources.tables import Forum, distinct_rows

DEFAULT_QUESTION_IDS = (1, 2, 3, 7, -1)
DEFAULT_KEY_RANGE = tuple(range(1, 11))


def _lookup(forum: Forum, table: str, column: str, keys: KeySet) -> DataFrame:
    df = restrict(forum.table(table), column, keys)
    if forum.deduplicated or table in ("users", "questions"):
        return df
    return distinct_rows(df, PRIMARY_KEYS[table])


def find_by_id(forum: Forum, ids: KeySet = DEFAULT_QUESTION_IDS, table: str = "questions") -> DataFrame:
    """Rows of ``table`` whose id is in ``ids``; one row per matching id."""
    return _lookup(forum, table, "id", ids)


FIND_BY_ID_SQL = """
SELECT DISTINCT * FROM questions WHERE id IN (1, 2, 3, 7, -1)
"""


def find_by_column(
    forum: Forum, table: str = "replies", column: str = "question_id", value: str | None = "7"
) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals ``value``, given as text.

    The text is read as the column's declared type with ``try_cast``: a value
    that cannot be read that way, or ``None``, matches nothing instead of
    failing. Text columns compare exactly (case, spaces and code points). A
    column the table lacks raises ``ValueError``.
    """
    schema = SCHEMAS[table]
    if column not in schema.fieldNames():
        raise ValueError(f"table {table} has no column {column!r}")
    df = forum.table(table)
    if value is None:
        df = df.limit(0)
    else:
        typed = F.lit(value).try_cast(schema[column].dataType)
        df = df.where(F.col(column) == typed)
    if forum.deduplicated or table in ("users", "questions"):
        return df
    return distinct_rows(df, PRIMARY_KEYS[table])


FIND_BY_COLUMN_SQL = """
SELECT DISTINCT * FROM replies WHERE question_id = TRY_CAST('7' AS BIGINT)
"""


def users_by_name(forum: Forum, fname: str, lname: str) -> DataFrame:
    """Every user whose first and last names equal the given ones exactly.

    Names are compared as plain values (no trimming, case folding or Unicode
    normalization); apostrophes and other characters need no escaping.
    """
    return forum.users.where((F.col("fname") == F.lit(fname)) & (F.col("lname") == F.lit(lname)))


USERS_BY_NAME_SQL = """
SELECT u.* FROM users u
JOIN (SELECT fname, lname FROM users WHERE id = 1) p
  ON u.fname = p.fname AND u.lname = p.lname
"""


def questions_by_author(forum: Forum, author_ids: KeySet = DEFAULT_KEY_RANGE) -> DataFrame:
    """Questions whose author_id is in ``author_ids`` (ids need not be users)."""
    return _lookup(forum, "questions", "author_id", author_ids)


QUESTIONS_BY_AUTHOR_SQL = """
SELECT * FROM questions WHERE author_id BETWEEN 1 AND 10
"""


def replies_by_question(forum: Forum, question_ids: KeySet = DEFAULT_KEY_RANGE) -> DataFrame:
    """Replies at every depth whose question_id is in ``question_ids``."""
    return _lookup(forum, "replies", "question_id", question_ids)


REPLIES_BY_QUESTION_SQL = """
SELECT DISTINCT * FROM replies WHERE question_id BETWEEN 1 AND 10
"""


def replies_by_user(forum: Forum, user_ids: KeySet = DEFAULT_KEY_RANGE) -> DataFrame:
    """Replies whose user_id is in ``user_ids``."""
    return _lookup(forum, "replies", "user_id", user_ids)


REPLIES_BY_USER_SQL = """
SELECT DISTINCT * FROM replies WHERE user_id BETWEEN 1 AND 10
"""


def scan(forum: Forum, table: str) -> DataFrame:
    """A whole table as stored, with its declared schema."""
    return forum.table(table)


USERS_ALL_SQL = "SELECT * FROM users"
QUESTIONS_ALL_SQL = "SELECT * FROM questions"
FOLLOWS_ALL_SQL = "SELECT * FROM question_followers"
REPLIES_ALL_SQL = "SELECT * FROM replies"
LIKES_ALL_SQL = "SELECT * FROM question_likes"
