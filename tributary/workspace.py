"""Where jobs keep intermediate and staged data.

Jobs that stage raw pages, cut lineage or keep streaming progress need a
folder every executor can reach.  The cluster names that folder in the
``spark.checkpoint.dir`` setting; this module only reads it.  Each run takes
its own fresh sub-folder, so concurrent runs never share files.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"

_CLEANUP_TURN = threading.RLock()


class NoSharedFolder(RuntimeError):
    """The session does not name a shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session.

    A session whose executors are threads of this process may leave it unset
    and then gets a temporary folder; on a cluster it must be set.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tributary-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made meanwhile remove their shuffle files as soon as they end.

    Otherwise Spark removes these when the driver next collects garbage.
    Threads of one session take turns, so that each finds the session's own setting.
    """
    with _CLEANUP_TURN:
        before = spark.conf.get(SHUFFLE_CLEANUP, None)
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                spark.conf.set(SHUFFLE_CLEANUP, before)


def share_listing_tasks(spark: SparkSession) -> None:
    """Let each of the session's listing tasks look up many files or folders; a number that the user set stays.

    By default Spark starts a task for every single one, up to 10000, which
    takes longer than reading small files.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, max(32, 4 * spark.sparkContext.defaultParallelism))


def share_reading_tasks(spark: SparkSession) -> None:
    """Let each of the session's reading tasks take hundreds of small files; a cost that the user set stays.

    By default Spark counts 4 MB for opening a file, so a task takes 32 at most
    and a load of small files writes a file for every 32 that it reads.
    """
    if spark.conf.get(OPEN_COST, None) is None:
        spark.conf.set(OPEN_COST, 256 * 1024)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder from then on.

    Nothing reads the shuffle files behind them again, so these are removed at once.
    """
    shared_root(df.sparkSession)
    with _shuffles_freed(df.sparkSession):
        query = df.select("*")  # a query takes the setting when it is made
    return query.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``checkpointed`` in Parquet files: smaller, read by column, and in tasks by size instead of one per partition."""
    path = fresh_path(df.sparkSession, label)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder for one run's data."""
    return f"{shared_root(spark)}/tributary/{label}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(label: str) -> str:
    """A new catalog table name, unique to one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
