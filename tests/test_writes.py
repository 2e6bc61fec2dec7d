"""Save batches, ingest snapshots, sequential ids and the nightly refresh."""

import os

import pytest
from pyspark.sql import functions as F

from agora.functions.ids import with_sequential_ids
from agora.operators import saves
from agora.plans import refresh as R
from agora.sources.tables import SchemaMismatch
from compare import assert_same, duck

SQL_CASES = [
    ("rejected_user_saves", R.rejected_user_saves, saves.REJECTED_USER_SAVES_SQL),
    ("rejected_question_saves", R.rejected_question_saves, saves.REJECTED_QUESTION_SAVES_SQL),
    ("save_rows", R.save_rows, saves.APPLY_USER_SAVES_SQL),
    ("insert_rows", R.insert_rows, saves.INSERT_ROWS_SQL),
    ("update_rows", R.update_rows, saves.UPDATE_ROWS_SQL),
    ("insert_with_lookup", R.insert_with_lookup, saves.INSERT_WITH_LOOKUP_SQL),
    ("user_save_changes", R.user_save_changes, saves.USER_SAVE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_save_jobs_match_sql(spark, data_dir, name, job, sql, which):
    path = os.path.join(data_dir, which)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_apply_saves_write_snapshots_matching_sql(spark, data_dir, tmp_path, which):
    path = os.path.join(data_dir, which)
    con = duck(path)
    users = R.apply_user_saves(spark, path, str(tmp_path / "u"))
    assert_same(users, con, saves.APPLY_USER_SAVES_SQL)
    assert os.path.isdir(tmp_path / "u" / "rejected_user_saves.parquet")
    questions = R.apply_question_saves(spark, path, str(tmp_path / "q"))
    assert_same(questions, con, saves.APPLY_QUESTION_SAVES_SQL)
    again = R.apply_question_saves(spark, path, str(tmp_path / "q2"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, questions.collect()))


def test_user_save_changes_agree_with_snapshot(spark, sf001):
    changes = R.user_save_changes(spark, sf001)
    before = {r["id"]: (r["fname"], r["lname"]) for r in spark.read.parquet(f"{sf001}/users.parquet").collect()}
    after = {r["id"]: (r["fname"], r["lname"]) for r in R.save_rows(spark, sf001).collect()}
    expected = {
        uid: ("insert" if uid not in before else "update")
        for uid, names in after.items()
        if before.get(uid) != names
    }
    got = {r["user_id"]: r["change"] for r in changes.collect()}
    assert got == expected
    for r in changes.collect():
        assert (r["new_fname"], r["new_lname"]) == after[r["user_id"]]
        if r["change"] == "update":
            assert (r["old_fname"], r["old_lname"]) == before[r["user_id"]]


@pytest.mark.parametrize(
    "table", ["users", "questions", "replies", "question_followers", "question_likes"]
)
def test_ingest_writes_one_row_per_id_and_reads_back(spark, odd_dir, tmp_path, table):
    out = R.ingest_table(spark, odd_dir, table, str(tmp_path))
    con = duck(odd_dir)
    assert_same(out, con, f"SELECT DISTINCT * FROM {table}")
    assert out.count() == out.select("id").distinct().count()


def test_ingest_fails_on_schema_mismatch_and_writes_nothing(spark, tmp_path):
    src = tmp_path / "src"
    bad = spark.createDataFrame([(1, "a", 3)], "id bigint, fname string, surname bigint")
    bad.write.parquet(str(src / "users.parquet"))
    with pytest.raises(SchemaMismatch):
        R.ingest_users(spark, str(src), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(spark):
    # Made-up rows with a repeated sort key; the second column breaks ties.
    rows = [(i % 7, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, u int")
    a = with_sequential_ids(df.repartition(13), ["k", "u"], 101).collect()
    b = with_sequential_ids(df.repartition(2), ["k", "u"], 101).collect()
    ids = sorted(r["id"] for r in a)
    assert ids == list(range(101, 1101))
    expected = {(k, u): 101 + i for i, (k, u) in enumerate(sorted(rows))}
    assert {(r["k"], r["u"]): r["id"] for r in a} == expected
    assert {(r["k"], r["u"]): r["id"] for r in b} == expected


def test_nightly_refresh_publishes_and_reruns_to_same_result(spark, odd_dir, tmp_path):
    out = str(tmp_path / "nightly")
    first = {r["table_name"]: r["row_count"] for r in R.nightly_forum_refresh(spark, odd_dir, out, "r1").collect()}
    con = duck(odd_dir)
    n_users = con.sql("SELECT COUNT(*) FROM users").fetchall()[0][0]
    inserts = con.sql(
        "SELECT COUNT(DISTINCT save_id) FROM user_saves WHERE id IS NULL AND fname IS NOT NULL AND lname IS NOT NULL"
    ).fetchall()[0][0]
    assert first["users"] == n_users + inserts
    for t in ("replies", "question_followers", "question_likes"):
        assert first[t] == con.sql(f"SELECT COUNT(DISTINCT id) FROM {t}").fetchall()[0][0]
    again = {r["table_name"]: r["row_count"] for r in R.nightly_forum_refresh(spark, odd_dir, out, "r1").collect()}
    assert again == first
    forum = R.read_published(spark, out, "r1")
    assert forum.users.count() == first["users"]


def test_nightly_refresh_resumes_after_a_stop(spark, odd_dir, tmp_path):
    out = str(tmp_path / "nightly")
    folder = f"{out}/runs/r2"
    # A stop part way: one finished part and one attempt with no success marker.
    R._step(spark, folder, "ingest_users", lambda: spark.read.parquet(f"{odd_dir}/users.parquet"))
    broken = f"{folder}/ingest_replies/attempt-cut"
    spark.read.parquet(f"{odd_dir}/replies.parquet").limit(5).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    with pytest.raises(Exception):
        R.published_sets(spark, out).collect()
    done = {r["table_name"]: r["row_count"] for r in R.nightly_forum_refresh(spark, odd_dir, out, "r2").collect()}
    clean_run = {
        r["table_name"]: r["row_count"]
        for r in R.nightly_forum_refresh(spark, odd_dir, str(tmp_path / "clean"), "r2").collect()
    }
    assert done == clean_run
    published = R.published_sets(spark, out).where(F.col("table_name") == "replies").collect()
    assert published and "attempt-cut" not in published[0]["folder"]


def test_each_night_publishes_its_own_input(spark, odd_dir, data_dir, tmp_path):
    out = str(tmp_path / "nightly")
    with pytest.raises(ValueError):
        R.nightly_forum_refresh(spark, odd_dir, out)
    # A stop while the first manifest was written leaves a folder without a success marker.
    os.makedirs(f"{out}/published/run_id=n1/attempt-cut/_temporary")
    counts = []
    for run_id, source in (("n1", odd_dir), ("n2", os.path.join(data_dir, "sf0.001"))):
        rows = R.nightly_forum_refresh(spark, source, out, run_id).collect()
        counts.append({r["table_name"]: r["row_count"] for r in rows}["question_likes"])
        assert counts[-1] == spark.read.parquet(f"{source}/question_likes.parquet").select("id").distinct().count()
    assert counts[0] != counts[1]


def test_jobs_on_a_published_set_skip_copy_removal_and_agree(spark, odd_dir, tmp_path):
    from agora.plans import queries as Q

    out = str(tmp_path / "nightly")
    R.nightly_forum_refresh(spark, odd_dir, out, "r3")
    forum = R.read_published(spark, out, "r3")

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    # Jobs reading only likes, follows or replies: same answer, fewer shuffles.
    for job in (Q.daily_like_counts, Q.repeated_likes, Q.repeated_follows, Q.reply_thread_roots):
        published, raw = job(spark, forum), job(spark, odd_dir)
        assert sorted(map(tuple, published.collect())) == sorted(map(tuple, raw.collect()))
    for job in (Q.daily_like_counts, Q.repeated_likes, Q.repeated_follows):
        assert shuffles(job(spark, forum)) < shuffles(job(spark, odd_dir))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_question_revisions_end_in_the_saved_questions(spark, data_dir, which):
    path = os.path.join(data_dir, which)
    history = R.question_revisions(spark, path)
    assert_same(history, duck(path), saves.QUESTION_REVISIONS_SQL)
    columns = ["id", "title", "body", "author_id"]
    current = history.where("is_current").withColumnRenamed("question_id", "id").select(columns)
    after = R.apply_question_saves(spark, path).select(columns)
    assert current.exceptAll(after).isEmpty() and after.exceptAll(current).isEmpty()
