"""Helpers for passing text to Arrow tasks and processing it in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty.

    Unlike strings, binary values can be passed to Python even if they contain invalid UTF-8.
    """
    return text_or_empty(column).cast("binary")


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a ``to_utf8_bytes`` column, replacing malformed bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def with_memory_cleanup(task: ArrowTask) -> ArrowTask:
    """Wrap a task to release unused Arrow memory on completion so idle workers do not retain it."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def blocks(
    sizes: np.ndarray, max_size: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        size_stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, side="right")
        )
        stop = min(max(size_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
