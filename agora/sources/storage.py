"""Where jobs write: shared scratch space and snapshot folders.

On a cluster, intermediate tables, checkpoints and snapshots must live on
storage every executor can reach. The session names it in
``spark.checkpoint.dir``; jobs read that setting and write beneath it. A
session that has none uses its warehouse location, which is shared as well.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared work folder of this session, set up on first use.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context); a session with neither works in a folder of its warehouse
    location, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the scratch root for one job run."""
    return f"{scratch_root(spark)}/agora/{kind}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable shared storage and cut its lineage.

    Used by iterative jobs so plans stay small and a lost executor recomputes
    from the last checkpoint rather than from the start.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return the snapshot as read back.

    The write fails if the folder exists, so a snapshot is never written over
    the data being read. Spark's commit protocol publishes the files only when
    every task has finished, so readers never see half a snapshot.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_table(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new scratch folder as Parquet and read back.

    Like :func:`checkpoint` it cuts the lineage and survives lost executors;
    the files are compressed and later reads take only the columns they need.
    """
    return write_snapshot(df, fresh_folder(df.sparkSession, kind))


def data_files(placed: DataFrame) -> set[str]:
    """The files that ``file_path`` names, each once: a list as long as Spark's own of the table."""
    return {unquote(r["file_path"]) for r in placed.select("file_path").distinct().collect()}


def _only_if_missing(error: AnalysisException) -> None:
    """Let every error pass on except that a path does not exist."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def folder_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its success marker).

    Only a missing marker means False. Storage that fails to answer raises, so
    that a job never takes existing data for absent.
    """
    try:
        spark.read.format("binaryFile").load(path + "/_SUCCESS").limit(1).count()
    except AnalysisException as error:
        _only_if_missing(error)
        return False
    return True


def write_attempt(df: DataFrame, base: str) -> str:
    """Write ``df`` to a new attempt folder under ``base`` and return its path.

    An attempt cut short never gets its success marker, so readers skip it,
    and it is never overwritten; a retry writes a new attempt.
    """
    target = f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def attempt_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold data files, by name.

    Spark's listing hides marker files such as ``_SUCCESS`` under a glob, so
    candidates are found from their visible data files and each is then
    confirmed with :func:`folder_complete`.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{pattern}/*").select("path")
        folders = files.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder")).distinct()
        rows = folders.collect()
    except AnalysisException as error:
        _only_if_missing(error)
        return []
    return sorted(r["folder"] for r in rows)


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The finished attempt under ``base`` (the first by name), if any."""
    for folder in attempt_folders(spark, f"{base.rstrip('/')}/attempt-*"):
        if folder_complete(spark, folder):
            return folder
    return None
