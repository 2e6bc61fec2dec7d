"""Erasing users: the right rows go, nothing new dangles, and untouched files stay."""

import os

from agora.operators.erasure import with_descendants
from agora.plans.erase import erase_users, read_remaining
from agora.sources.schemas import SCHEMAS

TABLES = [t for t in SCHEMAS if not t.endswith("_saves")]


def test_replies_below_erased_ones_at_any_depth(spark):
    chain = [(k, k - 1) for k in range(1, 40)]
    # A loop that an erased reply leads into, one without any, a missing parent and a lone root.
    links = [(0, None), *chain, (100, 101), (101, 102), (102, 100), (200, 201), (201, 200), (300, 999), (400, None)]
    frame = spark.createDataFrame(links, "id long, parent_id long")
    first = spark.createDataFrame([(7,), (7,), (101,)], "id long")
    got = sorted(r["id"] for r in with_descendants(frame, first).collect())
    assert got == [*range(7, 40), 100, 101, 102]
    assert with_descendants(frame, first.where("false")).count() == 0


def split_tables(spark, source, folder):
    """The tables in eight files each, by ranges of ids."""
    for table in TABLES:
        rows = spark.read.schema(SCHEMAS[table]).parquet(os.path.join(source, f"{table}.parquet"))
        rows.repartitionByRange(8, "id").write.parquet(f"{folder}/{table}.parquet")


def test_only_files_with_erased_rows_are_rewritten(spark, sf001, tmp_path):
    forum = str(tmp_path / "forum")
    split_tables(spark, sf001, forum)
    requests = spark.createDataFrame([(5,), (5,), (-1,), (None,)], "id long")
    erased = {(r["table_name"], r["row_id"]) for r in erase_users(spark, forum, requests, str(tmp_path / "one")).collect()}
    assert ("users", 5) in erased and len([t for t, _ in erased if t == "users"]) == 1
    left = read_remaining(spark, str(tmp_path / "one"))
    for table in TABLES:
        before = spark.read.parquet(f"{forum}/{table}.parquet")
        gone = {k for t, k in erased if t == table}
        want = sorted(r["id"] for r in before.select("id").collect() if r["id"] not in gone)
        assert sorted(r["id"] for r in left.table(table).select("id").collect()) == want
    files = spark.read.parquet(str(tmp_path / "one" / "files")).where("table_name = 'users'")
    assert sum("/forum/" in r["file"] for r in files.collect()) == 7

    again = erase_users(spark, left, requests, str(tmp_path / "two"))
    assert again.count() == 0
    assert all("/two/" not in r["file"] for r in spark.read.parquet(str(tmp_path / "two" / "files")).collect())
