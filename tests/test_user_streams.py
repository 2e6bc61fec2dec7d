"""Feeds and sessions kept by streams equal the batch jobs, in any order of arrival and after restarts."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from agora.streaming import feeds
from agora.streaming.parts import Parts, every_row, newest_of_key
from compare import assert_same, duck

TABLES = ("questions", "replies", "question_likes", "question_followers")
CASES = [
    (feeds.stream_user_reply_feed, feeds.STREAM_USER_REPLY_FEED_SQL),
    (feeds.stream_user_sessions, feeds.STREAM_USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("seed", [1, 2])
def test_streams_in_any_order(spark, odd_dir, tmp_path, job, sql, seed):
    """Rows arrive shuffled; the job runs after the first files, after all, and with nothing new."""
    source, work = tmp_path / "source", str(tmp_path / "work")
    source.mkdir()
    rng, files = random.Random(seed), []
    for name in TABLES:
        rows = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        order = rng.sample(range(rows.num_rows), rows.num_rows)
        files += [(name, part, rows.take(pa.array(order[part::3]))) for part in range(3)]
    rng.shuffle(files)
    for step, arrived in enumerate((files[:5], files[5:], [])):
        for name, part, rows in arrived:
            pq.write_table(rows, source / f"{name}-{part}.parquet")
        if step == 0 and {name for name, _, _ in arrived} != set(TABLES):
            job(spark, str(source), work, max_files_per_trigger=2).count()
            continue
        got = job(spark, str(source), work, max_files_per_trigger=2)
        con = duck(str(source))
        for name in TABLES:
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}-*.parquet')")
        assert_same(got, con, sql)


def test_parts_are_joined_and_batches_are_written_once(spark, tmp_path):
    schema = "user_id long, n long"
    parts = Parts(spark, str(tmp_path), most_parts=3)
    assert parts.newest() == -1
    for batch in range(9):
        part = spark.createDataFrame([(1, batch), (10 + batch, batch)], schema)
        parts.commit(batch, {"all": part, "last": part}, {"all": every_row, "last": newest_of_key("user_id")})
        assert parts.newest() == batch
        assert len(parts.folders(batch)["all"]) <= 3
    assert parts.rows("all", schema, 8).count() == 18
    last = newest_of_key("user_id")(parts.rows("last", schema, 8)).select("user_id", "n").collect()
    assert sorted(map(tuple, last)) == [(1, 8)] + [(10 + k, k) for k in range(9)]
    assert parts.rows("last", schema, 4).count() >= 6


def test_more_sessions_go_to_more_tasks(spark, tmp_path, monkeypatch):
    """The tasks that join sessions follow the number of sessions, not the session's number of partitions."""
    monkeypatch.setattr(feeds, "SESSIONS_PER_TASK", 100)
    source = tmp_path / "source"
    times = "timestamp_micros(id * 3600000000) AS created_at"
    for name, user in zip(TABLES, ("author_id", "user_id", "user_id", "user_id")):
        columns = {"questions": ["id", "'t' AS title", "'b' AS body", f"id AS {user}", times]}.get(name)
        columns = columns or ["id", "1L AS question_id", f"id AS {user}", times]
        spark.range(1000).selectExpr(*columns).write.parquet(str(source / f"{name}.parquet"))
    got = feeds.stream_user_sessions(spark, str(source), str(tmp_path / "work"))
    assert got.count() == 1000 and got.where("questions + replies + likes + follows = 4").count() == 1000
    files = [f for f in (tmp_path / "work" / "sessions").rglob("*.parquet")]
    assert len(files) > 8
