"""Helpers for reading shared storage from inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tidewatch.plans.scratch import materialize


def open_file(uri: str) -> pa.NativeFile:
    """Open a Spark file URI for random access, mapping Hadoop's ``s3a`` to PyArrow's ``s3``."""
    filesystem, path = FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
    return filesystem.open_input_file(path)


def make_side_table_loader(rows: DataFrame) -> Callable[[], pa.Table]:
    """Return a function that loads ``rows`` inside any task. ``rows`` must be bounded in size.

    Tasks read from the shared checkpoint directory. If PyArrow cannot open it, the table is
    broadcast instead.
    """
    materialized = materialize(rows)
    files = materialized.inputFiles()
    try:
        open_file(files[0]).close()
    except (OSError, pa.ArrowException):
        broadcast_table = rows.sparkSession.sparkContext.broadcast(
            materialized.toArrow()
        )
        return lambda: broadcast_table.value
    return lambda: pa.concat_tables(map(_read_parquet, files))


def _read_parquet(uri: str) -> pa.Table:
    with open_file(uri) as file:
        return pq.ParquetFile(file).read(use_threads=False)
