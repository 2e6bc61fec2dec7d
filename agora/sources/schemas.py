"""Declared schemas and constraints of the forum tables.

These are the table definitions of the forum, kept as data so that the
reading code, the write jobs and the audits all use one source of truth.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


USERS = _struct(("id", _L), ("fname", _S), ("lname", _S))
QUESTIONS = _struct(
    ("id", _L), ("title", _S), ("body", _S), ("author_id", _L), ("created_at", _TS)
)
REPLIES = _struct(
    ("id", _L),
    ("body", _S),
    ("parent_id", _L),
    ("question_id", _L),
    ("user_id", _L),
    ("created_at", _TS),
)
QUESTION_FOLLOWERS = _struct(
    ("id", _L), ("question_id", _L), ("user_id", _L), ("created_at", _TS)
)
QUESTION_LIKES = _struct(
    ("id", _L), ("user_id", _L), ("question_id", _L), ("created_at", _TS)
)
USER_SAVES = _struct(
    ("save_id", _L), ("id", _L), ("fname", _S), ("lname", _S), ("saved_at", _TS)
)
QUESTION_SAVES = _struct(
    ("save_id", _L),
    ("id", _L),
    ("title", _S),
    ("body", _S),
    ("author_id", _L),
    ("author_fname", _S),
    ("saved_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "replies": REPLIES,
    "question_followers": QUESTION_FOLLOWERS,
    "question_likes": QUESTION_LIKES,
    "user_saves": USER_SAVES,
    "question_saves": QUESTION_SAVES,
}

FORUM_TABLES = ("users", "questions", "replies", "question_followers", "question_likes")

# Key column of each table. Tables whose rows may arrive twice mark a copy by
# repeating this key with an identical row.
PRIMARY_KEYS: dict[str, str] = {
    "users": "id",
    "questions": "id",
    "replies": "id",
    "question_followers": "id",
    "question_likes": "id",
    "user_saves": "save_id",
    "question_saves": "save_id",
}

# Columns declared NOT NULL, in declaration order.
NOT_NULL: list[tuple[str, str]] = [
    ("users", "fname"),
    ("users", "lname"),
    ("questions", "title"),
    ("questions", "body"),
    ("questions", "author_id"),
    ("question_followers", "question_id"),
    ("question_followers", "user_id"),
    ("replies", "body"),
    ("replies", "question_id"),
    ("replies", "user_id"),
    ("question_likes", "user_id"),
    ("question_likes", "question_id"),
]

# References between tables: (table, column, target table). The target
# column is always ``id``.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("questions", "author_id", "users"),
    ("question_followers", "question_id", "questions"),
    ("question_followers", "user_id", "users"),
    ("replies", "question_id", "questions"),
    ("replies", "user_id", "users"),
    ("replies", "parent_id", "replies"),
    ("question_likes", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
]

# Declared maximum lengths of text columns, in Unicode code points.
MAX_LENGTHS: list[tuple[str, str, int]] = [
    ("users", "fname", 255),
    ("users", "lname", 255),
    ("questions", "title", 255),
    ("questions", "body", 1023),
    ("replies", "body", 1023),
]


def same_logical_type(a: T.DataType, b: T.DataType) -> bool:
    """True when a stored column type satisfies a declared one.

    Parquet timestamps written without a time zone flag are read by Spark as
    TIMESTAMP_NTZ; both hold the same microseconds since the epoch, so they
    satisfy a declared TIMESTAMP.
    """
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, ts) and isinstance(b, ts):
        return True
    return a == b
