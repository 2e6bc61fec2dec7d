"""Likes stored for lookups: nothing is lost, and a lookup reads a small share of the rows."""

import os

import pyarrow.parquet as pq

from agora.plans.lookup_table import LIKES_LOOKUP_TABLE_SQL, likes_lookup_table
from compare import assert_same, duck


def test_every_like_is_stored_once(spark, odd_dir, tmp_path):
    assert_same(likes_lookup_table(spark, odd_dir, str(tmp_path / "likes")), duck(odd_dir), LIKES_LOOKUP_TABLE_SQL)


def test_lookups_read_at_most_a_quarter(spark, data_dir, tmp_path):
    likes = likes_lookup_table(spark, os.path.join(data_dir, "sf0.1"), str(tmp_path / "likes"))
    files = [pq.ParquetFile(p).metadata for p in (tmp_path / "likes").rglob("*.parquet")]
    total = sum(f.num_rows for f in files)
    assert total == likes.count() >= 100_000
    for key in ("user_id", "question_id"):
        at = files[0].schema.names.index(key)
        spans = []
        for f in files:
            stats = [f.row_group(g).column(at).statistics for g in range(f.num_row_groups)]
            spans.append((min(s.min for s in stats), max(s.max for s in stats), f.num_rows))
        # The most rows are read for an id at which some file begins.
        assert max(sum(n for low, high, n in spans if low <= start <= high) for start, _, _ in spans) <= total / 4
