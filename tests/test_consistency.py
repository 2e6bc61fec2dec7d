"""What is kept fits together, nothing else is lost, and a second run rejects nothing."""

import os

import pytest

from agora.operators.consistency import REJECTED_ROWS_SQL
from agora.plans.consistent import consistent_forum_snapshot
from agora.sources.schemas import SCHEMAS
from agora.sources.tables import Forum
from compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_recursive_sql(spark, data_dir, tmp_path, folder):
    path, out = os.path.join(data_dir, folder), str(tmp_path / "kept")
    rejected = consistent_forum_snapshot(spark, path, out)
    assert_same(rejected, duck(path), REJECTED_ROWS_SQL)
    if folder == "odd":
        assert consistent_forum_snapshot(spark, Forum.read(spark, out, deduplicated=True)).count() == 0


def test_chains_rings_and_copies(spark):
    """Rows made up for the test: a long text high up takes everything below it along."""

    def table(name, *rows):
        width = len(SCHEMAS[name])
        return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], SCHEMAS[name])

    forum = Forum.of(
        spark,
        users=table("users", (1, "Ann", "Lee"), (2, "x" * 256, "Lee"), (3, "é" * 255, "Lee")),
        questions=table("questions", (1, "t", "b", 1), (2, "t", "b", 2), (3, "t" * 256, "b", 2), (4, "t", "b", 9)),
        replies=table(
            "replies",
            *[(1, "ok", None, 1, 1)] * 2,
            *[(2, "y" * 1024, 1, 1, 1)] * 2,
            *[(i, "below", i - 1, 1, 1) for i in range(3, 40)],
            (50, "ring", 51, 1, 3),
            (51, "ring", 50, 1, 3),
            (60, "ring of a lost author", 61, 1, 1),
            (61, "ring of a lost author", 60, 1, 2),
            (70, "no such parent", 99, 1, 1),
            (71, "no such question", None, 2, 1),
        ),
        question_followers=table("question_followers", (1, 1, 1), (2, 3, 1), (3, 1, 2)),
        question_likes=table("question_likes", (1, 1, 1), (2, 1, 4), (2, 1, 4)),
    )
    got = {tuple(r) for r in consistent_forum_snapshot(spark, forum).collect()}
    lost = "missing_reference"
    want = {("users", 2, "too_long"), ("questions", 2, lost), ("questions", 3, "too_long"), ("questions", 4, lost)}
    want |= {("replies", 2, "too_long")} | {("replies", i, lost) for i in [*range(3, 40), 60, 61, 70, 71]}
    want |= {("question_followers", 2, lost), ("question_followers", 3, lost), ("question_likes", 2, lost)}
    assert got == want
