"""Data-quality audits.

Parquet enforces none of the forum's declared constraints, so each becomes a
table-wide audit that reports and never removes. Audits count rows as stored,
copies included. Each audit is a handful of global aggregates unioned into
one small result; reference checks aggregate the referencing column first,
so a hot key is one partial row per task before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import code_points, has_outer_space, is_blank, is_nfc
from agora.sources.schemas import FOREIGN_KEYS, FORUM_TABLES, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS
from agora.sources.storage import stored_table
from agora.sources.tables import Forum

AUDIT_COLUMNS = ["table_name", "column_name", "violations"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row(df: DataFrame, table: str, column: str, violations) -> DataFrame:
    return df.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
    )


def check_primary_keys(forum: Forum) -> DataFrame:
    """Per forum table: rows minus distinct non-NULL ids (each copy and NULL counts one)."""
    frames = []
    for t in FORUM_TABLES:
        key = PRIMARY_KEYS[t]
        df = forum.table(t).select(key)
        frames.append(_row(df, t, key, F.count(F.lit(1)) - F.count_distinct(key)))
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'users' AS table_name, 'id' AS column_name, COUNT(*) - COUNT(DISTINCT id) AS violations FROM users
UNION ALL SELECT 'questions', 'id', COUNT(*) - COUNT(DISTINCT id) FROM questions
UNION ALL SELECT 'replies', 'id', COUNT(*) - COUNT(DISTINCT id) FROM replies
UNION ALL SELECT 'question_followers', 'id', COUNT(*) - COUNT(DISTINCT id) FROM question_followers
UNION ALL SELECT 'question_likes', 'id', COUNT(*) - COUNT(DISTINCT id) FROM question_likes
"""


def check_not_null(forum: Forum) -> DataFrame:
    """NULL count of every column declared NOT NULL, one scan per table."""
    frames = []
    for t in FORUM_TABLES:
        cols = [c for tt, c in NOT_NULL if tt == t]
        agg = forum.table(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            agg.unpivot([], cols, "column_name", "violations").select(
                F.lit(t).alias("table_name"), "column_name", F.col("violations").cast("bigint")
            )
        )
    return _union(frames)


CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, c in NOT_NULL
)


def _dangling_values(forum: Forum, table: str, column: str, target: str) -> DataFrame:
    """Each dangling value of ``table.column`` with how many stored rows hold it."""
    per_value = (
        forum.table(table)
        .where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ids = forum.table(target).select(F.col("id").alias("t_id"))
    return per_value.join(ids, per_value["v"] == ids["t_id"], "left_anti")


def check_foreign_keys(forum: Forum) -> DataFrame:
    """Rows whose non-NULL reference matches no id of the target table."""
    frames = [
        _row(_dangling_values(forum, t, c, target), t, c, F.coalesce(F.sum("n"), F.lit(0)))
        for t, c, target in FOREIGN_KEYS
    ]
    return _union(frames)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS violations FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)"
    for t, c, target in FOREIGN_KEYS
)


def check_lengths(forum: Forum) -> DataFrame:
    """Values longer than their declared limit, in Unicode code points."""
    frames = [
        _row(forum.table(t), t, c, F.count_if(code_points(F.col(c)) > n)) for t, c, n in MAX_LENGTHS
    ]
    return _union(frames)


CHECK_LENGTHS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
    for t, c, n in MAX_LENGTHS
)


def orphan_rows(forum: Forum) -> DataFrame:
    """Quarantine list: one row per (table, row id, column) whose reference dangles.

    The dangling values are found first, each once, and stored. Then their number is known
    before they are matched back to rows, so while they are few, they go to the rows, and
    the rows of a value that very many refer to stay where they are.
    """
    dangling = [
        _dangling_values(forum, t, c, target).select(F.lit(t).alias("t"), F.lit(c).alias("c"), "v")
        for t, c, target in FOREIGN_KEYS
    ]
    dangling = stored_table(_union(dangling), "dangling")
    frames = []
    for t, c, _ in FOREIGN_KEYS:
        missing = dangling.where((F.col("t") == t) & (F.col("c") == c)).select("v")
        rows = forum.table(t).select(F.col("id").alias("row_id"), F.col(c).alias("missing_id"))
        hit = rows.join(missing, rows["missing_id"] == missing["v"], "left_semi")
        frames.append(
            hit.select(
                F.lit(t).alias("table_name"), "row_id", F.lit(c).alias("column_name"), "missing_id"
            )
        )
    return _union(frames).dropDuplicates(["table_name", "row_id", "column_name"])


ORPHAN_ROWS_SQL = "\nUNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, id AS row_id, '{c}' AS column_name, {c} AS missing_id FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)"
    for t, c, target in FOREIGN_KEYS
)


def name_text_issues(forum: Forum) -> DataFrame:
    """User names that are blank, padded, not in NFC form, or over 255 code points."""
    u = forum.users
    f, ln = F.col("fname"), F.col("lname")
    blank_f, blank_l = F.coalesce(is_blank(f), F.lit(False)), F.coalesce(is_blank(ln), F.lit(False))
    outer = (~blank_f & F.coalesce(has_outer_space(f), F.lit(False))) | (
        ~blank_l & F.coalesce(has_outer_space(ln), F.lit(False))
    )
    not_nfc = (F.coalesce(~is_nfc(f), F.lit(False))) | (F.coalesce(~is_nfc(ln), F.lit(False)))
    too_long = F.coalesce(code_points(f) > 255, F.lit(False)) | F.coalesce(code_points(ln) > 255, F.lit(False))
    issues = F.array_compact(
        F.array(
            F.when(blank_f | blank_l, F.lit("blank")),
            F.when(outer, F.lit("outer_space")),
            F.when(not_nfc, F.lit("not_nfc")),
            F.when(too_long, F.lit("too_long")),
        )
    )
    return u.select(F.col("id").alias("user_id"), F.explode(issues).alias("issue"))


_WS_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

NAME_TEXT_ISSUES_SQL = f"""
WITH u AS (
  SELECT id, fname, lname,
    regexp_full_match(fname, '{_WS_CLASS}*') AS bf,
    regexp_full_match(lname, '{_WS_CLASS}*') AS bl
  FROM users)
SELECT id AS user_id, 'blank' AS issue FROM u WHERE bf OR bl
UNION ALL
SELECT id, 'outer_space' FROM u
WHERE (NOT bf AND regexp_matches(fname, '^{_WS_CLASS}|{_WS_CLASS}$'))
   OR (NOT bl AND regexp_matches(lname, '^{_WS_CLASS}|{_WS_CLASS}$'))
UNION ALL
SELECT id, 'not_nfc' FROM u WHERE fname <> nfc_normalize(fname) OR lname <> nfc_normalize(lname)
UNION ALL
SELECT id, 'too_long' FROM u WHERE length(fname) > 255 OR length(lname) > 255
"""


def check_save_batches(forum: Forum) -> DataFrame:
    """Audit both save batches before they are applied.

    Checks per batch: 'copies' (rows minus distinct save ids),
    'unknown_target' (saves naming an id that matches no row),
    'repeated_target' (saves sharing their target id with another save) and
    'inserts' (saves with no id).
    """
    frames = []
    for batch, target in (("user_saves", "users"), ("question_saves", "questions")):
        raw = forum.table(batch)
        saves = raw.dropDuplicates(["save_id"]).select("save_id", "id")
        ids = forum.table(target).select(F.col("id").alias("t_id"))
        copies = raw.agg((F.count(F.lit(1)) - F.count_distinct("save_id")).alias("v"))
        unknown = (
            saves.where(F.col("id").isNotNull())
            .join(ids, saves["id"] == ids["t_id"], "left_anti")
            .agg(F.count(F.lit(1)).alias("v"))
        )
        per_target = saves.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        repeated = per_target.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))
        inserts = saves.agg(F.count_if(F.col("id").isNull()).alias("v"))
        for name, df in (
            ("copies", copies),
            ("unknown_target", unknown),
            ("repeated_target", repeated),
            ("inserts", inserts),
        ):
            frames.append(
                df.select(
                    F.lit(batch).alias("table_name"),
                    F.lit(name).alias("check"),
                    F.col("v").cast("bigint").alias("violations"),
                )
            )
    return _union(frames)


CHECK_SAVE_BATCHES_SQL = "\nUNION ALL ".join(
    f"""SELECT * FROM (
  WITH s AS (SELECT DISTINCT save_id, id FROM {b}),
  r AS (SELECT id, COUNT(*) AS n FROM s WHERE id IS NOT NULL GROUP BY id)
  SELECT '{b}' AS table_name, 'copies' AS "check",
         (SELECT COUNT(*) - COUNT(DISTINCT save_id) FROM {b}) AS violations
  UNION ALL SELECT '{b}', 'unknown_target',
         (SELECT COUNT(*) FROM s WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM {t}))
  UNION ALL SELECT '{b}', 'repeated_target', (SELECT COALESCE(SUM(n), 0) FROM r WHERE n > 1)
  UNION ALL SELECT '{b}', 'inserts', (SELECT COUNT(*) FROM s WHERE id IS NULL))"""
    for b, t in (("user_saves", "users"), ("question_saves", "questions"))
)


def similar_name_users(forum: Forum) -> DataFrame:
    """Users whose names agree once Unicode form, outer white space and case are ignored.

    Names are normalized (NFC, outer White_Space removed, full case folding);
    users sharing both normalized names form a group named by its smallest
    id. Only groups of two or more are returned. The group table has one row
    per normalized name pair and is joined back on it.
    """
    from agora.functions.text import folded_name

    u = forum.users.select(
        F.col("id").alias("user_id"), folded_name("fname").alias("nf"), folded_name("lname").alias("nl")
    )
    groups = (
        u.groupBy("nf", "nl")
        .agg(F.min("user_id").alias("group_id"), F.count(F.lit(1)).alias("size"))
        .where(F.col("size") >= 2)
    )
    return u.join(groups, ["nf", "nl"]).select("user_id", "group_id")
