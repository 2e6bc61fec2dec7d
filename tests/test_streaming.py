"""Streaming jobs: results equal a batch recount, across stops and restarts.

The source folder receives the rows of a real table in slices, one file per
slice, to play the role of files arriving over time.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from agora.streaming import jobs
from compare import assert_same


def _slices(src_dir, table, folder, parts=3):
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"{table}-{i:04d}.parquet")
        files.append((f, data.slice(i * step, step)))
    return files


def _deliver(files, upto):
    for f, t in files[:upto]:
        if not os.path.exists(f):
            pq.write_table(t, f)


CASES = [
    ("question_likes", jobs.stream_ingest_question_likes, "SELECT DISTINCT * FROM question_likes"),
    ("question_followers", jobs.stream_ingest_question_followers, "SELECT DISTINCT * FROM question_followers"),
    ("replies", jobs.stream_ingest_replies, "SELECT DISTINCT * FROM replies"),
    ("question_likes", jobs.stream_question_like_counts,
     "SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1"),
    ("question_followers", jobs.stream_question_follow_counts,
     "SELECT question_id, COUNT(DISTINCT id) AS num_follows FROM question_followers GROUP BY 1"),
    ("replies", jobs.stream_question_reply_counts,
     "SELECT question_id, COUNT(DISTINCT id) AS num_replies, "
     "COUNT(DISTINCT CASE WHEN parent_id IS NULL THEN id END) AS num_root_replies FROM replies GROUP BY 1"),
    ("question_likes", jobs.stream_daily_like_counts,
     "SELECT question_id, CAST(created_at AS DATE) AS day, COUNT(DISTINCT id) AS num_likes "
     "FROM question_likes WHERE created_at IS NOT NULL GROUP BY 1, 2"),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_survives_restarts(spark, odd_dir, tmp_path, table, job, sql):
    src = tmp_path / "src"
    src.mkdir()
    files = _slices(odd_dir, table, str(src))
    work = str(tmp_path / "work")
    for upto in (1, 3):
        _deliver(files, upto)
        out = job(spark, str(src), work)
        assert_same(out, _duck_over(str(src), table), sql)
    # A restart with nothing new changes nothing.
    again = job(spark, str(src), work)
    assert_same(again, _duck_over(str(src), table), sql)


def _duck_over(folder, table):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}-*.parquet')")
    return con


def test_stream_most_liked_matches_batch_ranking(spark, odd_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    files = _slices(odd_dir, "question_likes", str(src), parts=4)
    work = str(tmp_path / "work")
    sql = """
      WITH c AS (SELECT question_id, COUNT(DISTINCT id) AS num_likes FROM question_likes GROUP BY 1)
      SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_likes DESC, question_id) AS INTEGER) AS rank,
             question_id, num_likes FROM c ORDER BY num_likes DESC, question_id LIMIT 10"""
    for upto in (1, 2, 4):
        _deliver(files, upto)
        out = jobs.stream_most_liked_questions(spark, str(src), work)
        assert_same(out, _duck_over(str(src), "question_likes"), sql, ordered=True)


def test_hourly_watermark_closes_hours_and_drops_late_rows(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    schema = "id bigint, user_id bigint, question_id bigint, created_at timestamp"

    def t(h, m):
        return dt.datetime(2025, 1, 1, h, m)

    # Made-up like rows, delivered as two files.
    first = [(1, 1, 7, t(10, 5)), (2, 2, 7, t(10, 10)), (3, 3, 8, t(12, 30))]
    second = [(4, 4, 7, t(10, 20)), (5, 5, 8, t(14, 0)), (3, 3, 8, t(12, 30))]
    work = str(tmp_path / "work")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(tmp_path / "a"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(tmp_path / "b"))
    for name, folder in (("question_likes-0001.parquet", "a"), ("question_likes-0002.parquet", "b")):
        part = [f for f in os.listdir(tmp_path / folder) if f.endswith(".parquet")][0]
        os.link(tmp_path / folder / part, src / name)
        out = jobs.stream_hourly_likes_watermarked(spark, str(src), work, lateness="1 hour")
    got = {(r["question_id"], r["hour_start"]): r["num_likes"] for r in out.collect()}
    assert got[(7, t(10, 0))] == 2
    assert got[(8, t(12, 0))] == 1
    assert (8, t(14, 0)) not in got


def test_backlog_is_read_in_bounded_batches(spark, odd_dir, tmp_path):
    from agora.streaming import jobs as J

    src = tmp_path / "src"
    src.mkdir()
    _deliver(_slices(odd_dir, "question_likes", str(src), parts=5), 5)
    stream = J.stream_table(spark, str(src), "question_likes", max_files_per_trigger=2)
    out = J.ingest_stream(stream, str(tmp_path / "work"))
    assert_same(out, _duck_over(str(src), "question_likes"), "SELECT DISTINCT * FROM question_likes")
    commits = os.listdir(tmp_path / "work" / "checkpoint" / "commits")
    assert len([c for c in commits if c.isdigit()]) == 3


def test_a_folder_of_part_files_is_read_like_one_file(spark, odd_dir, tmp_path):
    source = tmp_path / "forum"
    table = source / "question_likes.parquet"
    table.mkdir(parents=True)
    data = pq.read_table(os.path.join(odd_dir, "question_likes.parquet"))
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), table / "part-0.parquet")
    first = jobs.stream_question_like_counts(spark, str(source), str(tmp_path / "work"))
    assert first.count() > 0
    pq.write_table(data.slice(half), table / "part-1.parquet")
    got = jobs.stream_question_like_counts(spark, str(source), str(tmp_path / "work"))
    want = jobs.stream_question_like_counts(spark, odd_dir, str(tmp_path / "single"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_failing_storage_stops_a_merge_instead_of_losing_keys(spark, tmp_path, monkeypatch):
    from pyspark.errors import AnalysisException
    from pyspark.errors.exceptions.captured import CapturedException

    from agora.sources import storage
    from agora.streaming import tables

    table = str(tmp_path / "counts")

    def merge(key, batch_id):
        tables.merge_batch(spark, table, spark.createDataFrame([(key, 1)], "k long, n long"), ["k"], batch_id)

    merge(1, 0)

    with monkeypatch.context() as patch:
        patch.setattr(CapturedException, "getCondition", lambda self: "STORAGE_UNAVAILABLE")
        with pytest.raises(AnalysisException):
            merge(2, 1)
    merge(3, 2)
    assert sorted(r["k"] for r in tables.read_latest(spark, table, "k long, n long").collect()) == [1, 3]
    assert storage.finished_attempt(spark, str(tmp_path / "nothing")) is None
