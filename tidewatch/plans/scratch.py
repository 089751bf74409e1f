"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss, and gives later passes column
pruning and accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidewatch.folders import Folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or the session ends."""
    folder = Folder(
        spark, f"{scratch_root(spark).rstrip('/')}/tidewatch-{uuid.uuid4().hex}"
    )
    folder.create(until_exit=True)
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path inside a new scratch folder."""
    return f"{scratch_folder(spark).path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Consume results inside the block."""
    folders: list[Folder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up a query's shuffle files when it ends instead of waiting for garbage collection.

    In a series of steps that each write a table, only one step's shuffle is on disk at a time.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
