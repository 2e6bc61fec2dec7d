"""Applying incoming save batches to users and questions.

A save with a NULL id inserts a row; a save naming an existing id updates it
(the last save per id by ``saved_at``, then ``save_id``, wins); a save naming
an unknown id changes nothing. Invalid saves are rejected with a reason and
change nothing. Text is stored exactly as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.asof import greatest_until
from agora.functions.ids import with_sequential_ids
from agora.operators.writes import next_id, resolve_by_name, save_rows

SAVE_ORDER = ["saved_at", "save_id"]


def user_save_rejections(user_saves: DataFrame) -> DataFrame:
    """Saves rejected for a NULL name: save_id, id, reason."""
    saves = user_saves.dropDuplicates(["save_id"])
    reason = F.when(F.col("fname").isNull(), F.lit("fname_null")).when(
        F.col("lname").isNull(), F.lit("lname_null")
    )
    return saves.select("save_id", "id", reason.alias("reason")).where(F.col("reason").isNotNull())


REJECTED_USER_SAVES_SQL = """
SELECT DISTINCT save_id, id,
       CASE WHEN fname IS NULL THEN 'fname_null' ELSE 'lname_null' END AS reason
FROM user_saves WHERE fname IS NULL OR lname IS NULL
"""


def apply_user_saves(users: DataFrame, user_saves: DataFrame) -> DataFrame:
    """Every user after the batch: unchanged, updated and inserted."""
    saves = user_saves.dropDuplicates(["save_id"]).where(
        F.col("fname").isNotNull() & F.col("lname").isNotNull()
    )
    return save_rows(users, saves, SAVE_ORDER, ["fname", "lname"]).select(*users.columns)


APPLY_USER_SAVES_SQL = """
WITH s AS (SELECT DISTINCT * FROM user_saves WHERE fname IS NOT NULL AND lname IS NOT NULL),
upd AS (SELECT id, arg_max(fname, (saved_at, save_id)) AS fname, arg_max(lname, (saved_at, save_id)) AS lname
        FROM s WHERE id IS NOT NULL GROUP BY id),
ins AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM users)
               + ROW_NUMBER() OVER (ORDER BY saved_at, save_id) AS id, fname, lname
        FROM s WHERE id IS NULL)
SELECT u.id, COALESCE(upd.fname, u.fname) AS fname, COALESCE(upd.lname, u.lname) AS lname
FROM users u LEFT JOIN upd ON upd.id = u.id
UNION ALL SELECT id, fname, lname FROM ins
"""


def user_save_changes(users: DataFrame, user_saves: DataFrame) -> DataFrame:
    """Change feed of a batch: every user inserted or altered, old and new names."""
    after = apply_user_saves(users, user_saves)
    before = users.select(F.col("id").alias("__id"), F.col("fname").alias("old_fname"), F.col("lname").alias("old_lname"))
    joined = after.join(before, after["id"] == before["__id"], "left")
    is_insert = F.col("__id").isNull()
    changed = is_insert | ~F.col("fname").eqNullSafe(F.col("old_fname")) | ~F.col("lname").eqNullSafe(
        F.col("old_lname")
    )
    return joined.where(changed).select(
        F.col("id").alias("user_id"),
        F.when(is_insert, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        "old_fname",
        "old_lname",
        F.col("fname").alias("new_fname"),
        F.col("lname").alias("new_lname"),
    )


def _question_saves_resolved(question_saves: DataFrame, users: DataFrame) -> DataFrame:
    saves = question_saves.dropDuplicates(["save_id"])
    resolved = resolve_by_name(saves, users, "author_fname", "author_id", "author")
    reason = (
        F.when(F.col("title").isNull(), F.lit("title_null"))
        .when(F.col("body").isNull(), F.lit("body_null"))
        .when(F.col("author").isNull(), F.lit("author_unresolved"))
    )
    return resolved.withColumn("reason", reason)


def question_save_rejections(question_saves: DataFrame, users: DataFrame) -> DataFrame:
    """Saves rejected with the first reason that applies: save_id, id, reason."""
    r = _question_saves_resolved(question_saves, users)
    return r.where(F.col("reason").isNotNull()).select("save_id", "id", "reason")


REJECTED_QUESTION_SAVES_SQL = """
WITH s AS (SELECT DISTINCT * FROM question_saves),
n AS (SELECT fname, MIN(id) AS uid FROM users GROUP BY fname),
r AS (SELECT s.*, COALESCE(s.author_id, n.uid) AS author FROM s LEFT JOIN n ON n.fname = s.author_fname)
SELECT save_id, id,
  CASE WHEN title IS NULL THEN 'title_null' WHEN body IS NULL THEN 'body_null'
       ELSE 'author_unresolved' END AS reason
FROM r WHERE title IS NULL OR body IS NULL OR author IS NULL
"""


def _accepted_question_saves(question_saves: DataFrame, users: DataFrame) -> DataFrame:
    resolved = _question_saves_resolved(question_saves, users).where(F.col("reason").isNull())
    return resolved.select("save_id", "id", "title", "body", F.col("author").alias("author_id"), "saved_at")


def apply_question_saves(questions: DataFrame, question_saves: DataFrame, users: DataFrame) -> DataFrame:
    """Every question after the batch; authors given by first name are resolved.

    Updates keep ``created_at``; inserts take ``saved_at`` as ``created_at``.
    """
    out = save_rows(
        questions,
        _accepted_question_saves(question_saves, users),
        SAVE_ORDER,
        ["title", "body", "author_id"],
        insert_columns={"created_at": F.col("saved_at")},
    )
    return out.select(*questions.columns)


APPLY_QUESTION_SAVES_SQL = """
WITH s AS (SELECT DISTINCT * FROM question_saves),
n AS (SELECT fname, MIN(id) AS uid FROM users GROUP BY fname),
a AS (SELECT s.save_id, s.id, s.title, s.body, COALESCE(s.author_id, n.uid) AS author_id, s.saved_at
      FROM s LEFT JOIN n ON n.fname = s.author_fname
      WHERE s.title IS NOT NULL AND s.body IS NOT NULL AND COALESCE(s.author_id, n.uid) IS NOT NULL),
upd AS (SELECT id, arg_max(title, (saved_at, save_id)) AS title, arg_max(body, (saved_at, save_id)) AS body,
               arg_max(author_id, (saved_at, save_id)) AS author_id
        FROM a WHERE id IS NOT NULL GROUP BY id),
ins AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM questions)
               + ROW_NUMBER() OVER (ORDER BY saved_at, save_id) AS id, title, body, author_id,
               saved_at AS created_at
        FROM a WHERE id IS NULL)
SELECT q.id, CASE WHEN upd.id IS NULL THEN q.title ELSE upd.title END AS title,
       CASE WHEN upd.id IS NULL THEN q.body ELSE upd.body END AS body,
       CASE WHEN upd.id IS NULL THEN q.author_id ELSE upd.author_id END AS author_id, q.created_at
FROM questions q LEFT JOIN upd ON upd.id = q.id
UNION ALL SELECT id, title, body, author_id, created_at FROM ins
"""


def question_revisions(questions: DataFrame, question_saves: DataFrame, users: DataFrame) -> DataFrame:
    """Every version of every question, with the time span in which it was valid.

    The stored row comes first, then one revision for each accepted save in save
    order, even if it changes nothing; a new question starts with its save. The
    last revisions are the questions that :func:`apply_question_saves` returns.
    """
    accepted = _accepted_question_saves(question_saves, users)
    edits = accepted.join(questions.select("id"), "id", "left_semi")
    new = with_sequential_ids(accepted.where(F.col("id").isNull()).drop("id"), SAVE_ORDER, next_id(questions))
    stored = questions.select(
        "id", "title", "body", "author_id", F.col("created_at").alias("saved_at"), F.lit(None).cast("long").alias("save_id")
    )
    versions = stored.unionByName(edits).unionByName(new)
    in_turn = Window.partitionBy("id").orderBy(F.col("save_id").isNotNull(), *SAVE_ORDER)
    return versions.select(
        F.col("id").alias("question_id"),
        F.row_number().over(in_turn).alias("revision"),
        "title",
        "body",
        "author_id",
        F.col("saved_at").alias("valid_from"),
        F.lead("saved_at").over(in_turn).alias("valid_to"),
        F.lead("id").over(in_turn).isNull().alias("is_current"),
    )


QUESTION_REVISIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM question_saves),
n AS (SELECT fname, MIN(id) AS uid FROM users GROUP BY fname),
a AS (SELECT s.save_id, s.id, s.title, s.body, COALESCE(s.author_id, n.uid) AS author_id, s.saved_at
      FROM s LEFT JOIN n ON n.fname = s.author_fname
      WHERE s.title IS NOT NULL AND s.body IS NOT NULL AND COALESCE(s.author_id, n.uid) IS NOT NULL),
v AS (SELECT id, title, body, author_id, created_at AS since, 0 AS turn, NULL AS save_id FROM questions
      UNION ALL SELECT id, title, body, author_id, saved_at, 1, save_id FROM a WHERE id IN (SELECT id FROM questions)
      UNION ALL SELECT (SELECT COALESCE(MAX(id), 0) FROM questions) + ROW_NUMBER() OVER (ORDER BY saved_at, save_id),
                       title, body, author_id, saved_at, 1, save_id FROM a WHERE id IS NULL)
SELECT id AS question_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS revision, title, body, author_id,
       since AS valid_from, LEAD(since) OVER w AS valid_to, LEAD(id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY turn, since, save_id)
"""


def reply_question_revisions(replies: DataFrame, revisions: DataFrame) -> DataFrame:
    """The version of its question that each reply answered, and how many came later.

    ``replies``: one row per id. ``revisions``: see :func:`question_revisions`. A reply
    older than its question, or than every dated version, answers the first one. Replies
    on unknown questions keep their row.
    """
    replies = replies.select(F.col("id").alias("reply_id"), "question_id", "created_at")
    marks = revisions.where(F.col("valid_from").isNotNull())
    marks = marks.select("question_id", F.col("valid_from").alias("created_at"), F.struct("revision", "title").alias("answered"))
    first = F.min(F.struct("revision", "title")).alias("first")
    counts = revisions.groupBy("question_id").agg(F.max("revision").alias("last"), first)
    answered = greatest_until(replies, marks, "question_id", "created_at", "answered").join(counts, "question_id", "left")
    found = answered.withColumn("answered", F.coalesce("answered", "first"))
    return found.select(
        "reply_id",
        "question_id",
        F.col("answered.revision").alias("revision"),
        F.col("answered.title").alias("title"),
        (F.col("last") - F.col("answered.revision")).alias("later_revisions"),
    )


REPLY_QUESTION_REVISIONS_SQL = f"""
WITH v AS ({QUESTION_REVISIONS_SQL}),
r AS (SELECT DISTINCT id, question_id, created_at FROM replies),
n AS (SELECT question_id, MAX(revision) AS last FROM v GROUP BY 1),
a AS (SELECT r.id AS reply_id, r.question_id, CASE WHEN n.last IS NOT NULL THEN COALESCE(MAX(v.revision), 1) END AS revision, n.last
      FROM r LEFT JOIN n ON n.question_id = r.question_id
      LEFT JOIN v ON v.question_id = r.question_id AND v.valid_from <= r.created_at
      GROUP BY r.id, r.question_id, n.last)
SELECT a.reply_id, a.question_id, a.revision, v.title, a.last - a.revision AS later_revisions
FROM a LEFT JOIN v ON v.question_id = a.question_id AND v.revision = a.revision
"""


USER_SAVE_CHANGES_SQL = f"""
WITH after AS ({APPLY_USER_SAVES_SQL})
SELECT a.id AS user_id, CASE WHEN u.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       u.fname AS old_fname, u.lname AS old_lname, a.fname AS new_fname, a.lname AS new_lname
FROM after a LEFT JOIN users u ON u.id = a.id
WHERE u.id IS NULL OR a.fname IS DISTINCT FROM u.fname OR a.lname IS DISTINCT FROM u.lname
"""


INSERT_ROWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM user_saves WHERE id IS NULL AND fname IS NOT NULL AND lname IS NOT NULL)
SELECT id, fname, lname FROM users
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM users) + ROW_NUMBER() OVER (ORDER BY saved_at, save_id), fname, lname
FROM s
"""

UPDATE_ROWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM user_saves WHERE fname IS NOT NULL AND lname IS NOT NULL),
upd AS (SELECT id, arg_max(fname, (saved_at, save_id)) AS fname, arg_max(lname, (saved_at, save_id)) AS lname
        FROM s WHERE id IS NOT NULL GROUP BY id)
SELECT u.id, COALESCE(upd.fname, u.fname) AS fname, COALESCE(upd.lname, u.lname) AS lname
FROM users u LEFT JOIN upd ON upd.id = u.id
"""

INSERT_WITH_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM question_saves WHERE id IS NULL),
n AS (SELECT fname, MIN(id) AS uid FROM users GROUP BY fname),
a AS (SELECT s.save_id, s.title, s.body, COALESCE(s.author_id, n.uid) AS author_id, s.saved_at
      FROM s LEFT JOIN n ON n.fname = s.author_fname
      WHERE s.title IS NOT NULL AND s.body IS NOT NULL AND COALESCE(s.author_id, n.uid) IS NOT NULL)
SELECT id, title, body, author_id, created_at FROM questions
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM questions) + ROW_NUMBER() OVER (ORDER BY saved_at, save_id),
       title, body, author_id, saved_at
FROM a
"""
