"""Rows whose reference leads nowhere are found without moving all rows."""

from agora.operators.quality import orphan_rows
from agora.sources.tables import Forum


def test_rows_are_not_dealt_out_by_what_they_refer_to(spark, sf001, capsys):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    # The tables are larger than this, the few dangling values are not.
    spark.conf.set(key, "60000")
    try:
        orphan_rows(Forum.read(spark, sf001)).explain()
    finally:
        spark.conf.set(key, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(missing_id" not in plan
