"""Session-level settings the jobs read: checkpoint and warehouse folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` as configured for the cluster. When it is
    unset (a bare local session) a folder under the warehouse is used and
    registered with the SparkContext so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/starmart-{name}-{uuid.uuid4().hex[:12]}"


# Folders that the innermost ``temporary_tables`` block has to remove.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def saved(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Cuts the lineage, so that steps that read the result several times do not
    compute it again, and a lost executor costs only a reread of the files.
    A ``temporary_tables`` block around the call removes the table, unless
    it is to be kept.
    """
    path = scratch_path(df.sparkSession, name)
    made = _temporary.get()
    if made is not None and not keep:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`saved` writes inside the block when it ends.

    For work whose results are written or collected before the end, as a
    DataFrame that still reads such a table fails afterwards. Tables written
    by other threads or by an inner block are left to them.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session uses, at least one."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)
