"""Jobs that write: ingest snapshots, save batches, and the nightly refresh.

Every job writes to folders it creates itself. Without an explicit ``out``
folder, a fresh one is made under the session's shared scratch root (see
:mod:`agora.sources.storage`). Jobs return what they wrote, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import quality, saves, writes
from agora.sources.schemas import FORUM_TABLES, PRIMARY_KEYS, SCHEMAS
from agora.sources.storage import (
    finished_attempt,
    fresh_folder,
    write_attempt,
    write_snapshot,
)
from agora.sources.tables import Forum, clustered_by_key, read_table, table_path


def _out(spark: SparkSession, out: str | None, kind: str) -> str:
    return out.rstrip("/") if out else fresh_folder(spark, kind)


def ingest_table(spark: SparkSession, path: str, name: str, out: str | None = None) -> DataFrame:
    """Load one forum table with its declared schema and write a snapshot.

    A stored schema that differs in column names or types fails before
    anything is written. Copies (repeated ids) are reduced to one row; values
    are kept exactly as stored, dangling references included.
    """
    df = read_table(spark, path, name, validate=True)
    df = clustered_by_key(df, PRIMARY_KEYS[name], dedupe=name not in ("users", "questions"))
    return write_snapshot(df, table_path(_out(spark, out, f"ingest_{name}"), name))


def ingest_users(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return ingest_table(spark, path, "users", out)


def ingest_questions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return ingest_table(spark, path, "questions", out)


def ingest_replies(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return ingest_table(spark, path, "replies", out)


def ingest_question_followers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return ingest_table(spark, path, "question_followers", out)


def ingest_question_likes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return ingest_table(spark, path, "question_likes", out)


def apply_user_saves(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply user_saves to users; write the next users snapshot and the quarantine."""
    forum = Forum.read(spark, path)
    folder = _out(spark, out, "apply_user_saves")
    write_snapshot(saves.user_save_rejections(forum.table("user_saves")), table_path(folder, "rejected_user_saves"))
    nxt = saves.apply_user_saves(forum.users, forum.table("user_saves"))
    return write_snapshot(nxt, table_path(folder, "users"))


def apply_question_saves(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply question_saves to questions; write the next snapshot and the quarantine."""
    forum = Forum.read(spark, path)
    folder = _out(spark, out, "apply_question_saves")
    qs = forum.table("question_saves")
    write_snapshot(saves.question_save_rejections(qs, forum.users), table_path(folder, "rejected_question_saves"))
    nxt = saves.apply_question_saves(forum.questions, qs, forum.users)
    return write_snapshot(nxt, table_path(folder, "questions"))


def rejected_user_saves(spark: SparkSession, path: str) -> DataFrame:
    return saves.user_save_rejections(Forum.read(spark, path).table("user_saves"))


def rejected_question_saves(spark: SparkSession, path: str) -> DataFrame:
    forum = Forum.read(spark, path)
    return saves.question_save_rejections(forum.table("question_saves"), forum.users)


def user_save_changes(spark: SparkSession, path: str) -> DataFrame:
    forum = Forum.read(spark, path)
    return saves.user_save_changes(forum.users, forum.table("user_saves"))


# The generic write operators, driven by the save batches.
def insert_rows(spark: SparkSession, path: str) -> DataFrame:
    """users plus the batch's valid new users, numbered in save order."""
    forum = Forum.read(spark, path)
    batch = forum.table("user_saves").dropDuplicates(["save_id"]).where(
        F.col("id").isNull() & F.col("fname").isNotNull() & F.col("lname").isNotNull()
    )
    return writes.insert_rows(forum.users, batch.select("saved_at", "save_id", "fname", "lname"),
                              saves.SAVE_ORDER)


def update_rows(spark: SparkSession, path: str) -> DataFrame:
    """users with the batch's last valid edit per known id applied."""
    forum = Forum.read(spark, path)
    batch = forum.table("user_saves").dropDuplicates(["save_id"]).where(
        F.col("fname").isNotNull() & F.col("lname").isNotNull()
    )
    return writes.update_rows(forum.users, writes.latest_per_id(batch, saves.SAVE_ORDER, ["fname", "lname"]))


def save_rows(spark: SparkSession, path: str) -> DataFrame:
    """users after the whole mixed batch (inserts and updates together)."""
    forum = Forum.read(spark, path)
    return saves.apply_user_saves(forum.users, forum.table("user_saves"))


def insert_with_lookup(spark: SparkSession, path: str) -> DataFrame:
    """questions plus the batch's new questions, authors found by first name."""
    forum = Forum.read(spark, path)
    qs = forum.table("question_saves").where(F.col("id").isNull())
    return saves.apply_question_saves(forum.questions, qs, forum.users)


def write_users_snapshot(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """users written to a new snapshot folder and read back."""
    users = Forum.read(spark, path).users
    return write_snapshot(users, table_path(_out(spark, out, "write_snapshot"), "users"))


# The nightly run.
def _step(spark: SparkSession, folder: str, name: str, build) -> str:
    """Write one part of a snapshot set once; a rerun reuses a finished part."""
    base = f"{folder}/{name}"
    return finished_attempt(spark, base) or write_attempt(build(), base)


def _run_steps(spark: SparkSession, folder: str, steps: dict) -> dict[str, str]:
    """Write independent parts concurrently; returns part name -> folder."""
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(steps)))) as pool:
        futures = {name: pool.submit(_step, spark, folder, name, build) for name, build in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def nightly_forum_refresh(
    spark: SparkSession, path: str, out: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Ingest the five tables, apply both save batches, write audits, publish.

    Parts are written under ``<out>/runs/<run_id>/``; the set is published by
    writing its manifest (table, folder, row count) to
    ``<out>/published/run_id=<run_id>`` last. A run stopped part way leaves
    no manifest, so readers keep the previous complete set
    (:func:`published_sets`); rerunning with the same ``run_id`` reuses the
    finished parts and completes the set with the same result. Each night needs
    a ``run_id`` of its own, so one must be given along with ``out``.
    """
    if out and not run_id:
        raise ValueError("a run written to out needs a run_id, such as its date")
    run_id = run_id or "nightly"
    root = _out(spark, out, "nightly")
    folder = f"{root}/runs/{run_id}"
    done = finished_attempt(spark, f"{root}/published/run_id={run_id}")
    if done:
        return _row_counts(spark.read.parquet(done))

    # Validate every input's schema before anything is written.
    inputs = {n: read_table(spark, path, n, validate=True) for n in (*FORUM_TABLES, "user_saves", "question_saves")}
    user_saves, question_saves = inputs["user_saves"], inputs["question_saves"]
    raw = Forum.of(spark, **{n: inputs[n] for n in FORUM_TABLES})

    def ingest(name: str):
        keep_all = name in ("users", "questions")
        return lambda: clustered_by_key(inputs[name], PRIMARY_KEYS[name], dedupe=not keep_all)

    # Independent parts are submitted together from threads; Spark runs the
    # jobs side by side, so small parts do not leave the cluster idle.
    first = {f"ingest_{n}": ingest(n) for n in FORUM_TABLES}
    first["rejected_user_saves"] = lambda: saves.user_save_rejections(user_saves)
    for audit in ("check_primary_keys", "check_not_null", "check_foreign_keys", "check_lengths"):
        first[audit] = lambda a=audit: getattr(quality, a)(raw)
    parts = _run_steps(spark, folder, first)

    def stored(part: str, name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(parts[part])

    parts["users"] = _step(
        spark, folder, "users", lambda: saves.apply_user_saves(stored("ingest_users", "users"), user_saves)
    )
    next_users = stored("users", "users")
    parts.update(
        _run_steps(
            spark,
            folder,
            {
                "rejected_question_saves": lambda: saves.question_save_rejections(question_saves, next_users),
                "questions": lambda: saves.apply_question_saves(
                    stored("ingest_questions", "questions"), question_saves, next_users
                ),
            },
        )
    )

    published = {
        "users": parts["users"],
        "questions": parts["questions"],
        "replies": parts["ingest_replies"],
        "question_followers": parts["ingest_question_followers"],
        "question_likes": parts["ingest_question_likes"],
    }
    with ThreadPoolExecutor(max_workers=len(published)) as pool:
        counts = dict(zip(published, pool.map(lambda p: spark.read.parquet(p).count(), published.values())))
    rows = [(name, p, counts[name]) for name, p in published.items()]
    manifest = spark.createDataFrame(rows, "table_name string, folder string, row_count bigint")
    done = _step(spark, f"{root}/published", f"run_id={run_id}", lambda: manifest.coalesce(1))
    return _row_counts(spark.read.parquet(done))


def _row_counts(manifest: DataFrame) -> DataFrame:
    return manifest.select("table_name", F.col("row_count").cast("bigint"))


def published_sets(spark: SparkSession, out: str) -> DataFrame:
    """Manifests of every published snapshot set under ``out``."""
    return spark.read.parquet(f"{out.rstrip('/')}/published")


def read_published(spark: SparkSession, out: str, run_id: str) -> Forum:
    """The forum of one published snapshot set; its tables hold no copies."""
    rows = published_sets(spark, out).where(F.col("run_id") == run_id).collect()
    tables = {r["table_name"]: spark.read.schema(SCHEMAS[r["table_name"]]).parquet(r["folder"]) for r in rows}
    return Forum.of(spark, deduplicated=True, **tables)


def question_revisions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The edit history of every question, written as a table and read back."""
    forum = Forum.read(spark, path)
    history = saves.question_revisions(forum.questions, forum.table("question_saves"), forum.users)
    return write_snapshot(history, table_path(_out(spark, out, "question_revisions"), "question_revisions"))


def question_pages(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the question pages serving table, write it, and return it read back."""
    from agora.operators import serving

    pages = serving.question_pages(Forum.read(spark, path))
    return write_snapshot(pages, table_path(_out(spark, out, "question_pages"), "question_pages"))


def incremental_like_counts(
    spark: SparkSession, path: str, out: str | None = None, cutoff: str = "2025-07-01"
) -> DataFrame:
    """Store like counts of rows before ``cutoff``, then merge in all later rows.

    Merge 0 builds the stored table from the earlier rows; merge 1 adds the
    increment (rows on or after the cutoff, and rows without a time). The
    result equals a full recount of distinct like ids per question.
    """
    from agora.operators import incremental

    table = _out(spark, out, "like_counts")
    likes = read_table(spark, path, "question_likes")
    base, increment = incremental.split_at(likes, cutoff)
    incremental.merge_likes(spark, table, base, 0)
    incremental.merge_likes(spark, table, increment, 1)
    return incremental.read_counts(spark, table)


# Reference SQL for what the writing jobs return.
INGEST_USERS_SQL = "SELECT * FROM users"
INGEST_QUESTIONS_SQL = "SELECT * FROM questions"
INGEST_REPLIES_SQL = "SELECT DISTINCT * FROM replies"
INGEST_QUESTION_FOLLOWERS_SQL = "SELECT DISTINCT * FROM question_followers"
INGEST_QUESTION_LIKES_SQL = "SELECT DISTINCT * FROM question_likes"
WRITE_SNAPSHOT_SQL = "SELECT * FROM users"
INCREMENTAL_LIKE_COUNTS_SQL = """
SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1
"""
NIGHTLY_FORUM_REFRESH_SQL = """
SELECT 'users' AS table_name,
       (SELECT COUNT(*) FROM users)
       + (SELECT COUNT(DISTINCT save_id) FROM user_saves
          WHERE id IS NULL AND fname IS NOT NULL AND lname IS NOT NULL) AS row_count
UNION ALL
SELECT 'questions',
       (SELECT COUNT(*) FROM questions)
       + (SELECT COUNT(*) FROM (
            WITH s AS (SELECT DISTINCT * FROM question_saves),
            nu AS (
              SELECT u.id, COALESCE(x.fname, u.fname) AS fname FROM users u
              LEFT JOIN (SELECT id, arg_max(fname, (saved_at, save_id)) AS fname
                         FROM (SELECT DISTINCT * FROM user_saves)
                         WHERE id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL
                         GROUP BY id) x ON x.id = u.id
              UNION ALL
              SELECT (SELECT COALESCE(MAX(id), 0) FROM users)
                     + ROW_NUMBER() OVER (ORDER BY saved_at, save_id), fname
              FROM (SELECT DISTINCT * FROM user_saves)
              WHERE id IS NULL AND fname IS NOT NULL AND lname IS NOT NULL),
            n AS (SELECT fname, MIN(id) AS uid FROM nu GROUP BY fname)
            SELECT s.save_id FROM s LEFT JOIN n ON n.fname = s.author_fname
            WHERE s.id IS NULL AND s.title IS NOT NULL AND s.body IS NOT NULL
              AND COALESCE(s.author_id, n.uid) IS NOT NULL))
UNION ALL SELECT 'replies', COUNT(DISTINCT id) FROM replies
UNION ALL SELECT 'question_followers', COUNT(DISTINCT id) FROM question_followers
UNION ALL SELECT 'question_likes', COUNT(DISTINCT id) FROM question_likes
"""
