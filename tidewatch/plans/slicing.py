"""Range-partition ordered data into balanced slices, so a skewed key is not limited to one task.

``Window.partitionBy(key).orderBy(order)`` sends all rows of a key to one task, and all rows of
the table if there is no key. Here rows are range-partitioned by (key hash, order), with sampled
rows as boundaries. A typical key falls inside one slice, a hot key spans as many slices as it
needs, and at most one key crosses each boundary.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, TimestampType

SLICE_COL = "_slice"
OWN_COL = "_own"
_POINT_COL = "_point"

ROWS_PER_SLICE = 2_000_000
MIN_ROWS_PER_SLICE = 500
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

Point = Sequence[int]


def assign_range_index(
    rows: DataFrame, point_col: str, bounds: Sequence[Point], name: str
) -> DataFrame:
    """Add column ``name``: the number of sorted ``bounds`` below the integer array ``point_col``.

    This is a binary search with one projection per level, which stays in generated code and
    takes only log(bounds) comparisons per row.
    """
    rows = rows.withColumn(name, F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        step = 1 << level
        bound = f"get({_points_sql(bounds[step - 1 :: 2 * step])}, shiftright({name}, {level + 1}))"
        rows = rows.withColumn(
            name, F.expr(f"{name} + IF({point_col} > {bound}, {step}, 0)")
        )
    return rows


def build_sort_key(rows: DataFrame, order: Sequence[str]) -> Column:
    """Encode the ``order`` columns as an integer array with the same sort order."""
    return F.expr(f"array({', '.join(_as_integer(rows, name) for name in order)})")


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for a table of ``size`` rows. Slice ``i`` ends with ``sample[cuts[i]]``."""

    keys: Sequence[str]
    order: Sequence[str]
    coordinates: Sequence[str]
    sample: Sequence[Point]
    cuts: Sequence[int]
    size: int

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        reach: int = 1,
    ) -> SliceBoundaries:
        """Compute the slice boundaries in one pass over the key and order columns.

        ``order`` names non-null integer, boolean or timestamp columns, and ``rows`` must be
        deterministic across reads. Each slice gets at least ``reach`` sampled rows, which
        ``overlap`` requires to look back or ahead by that many rows.
        """
        spark = rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        slice_limit = min(MAX_SLICES, 8 * max(cores, partitions))
        coordinates = [*_hash_keys(keys), *(_as_integer(rows, name) for name in order)]
        sample, size = _sample_points(
            rows, coordinates, slice_limit * SAMPLES_PER_SLICE
        )
        target_slices = cores * math.ceil(size / (ROWS_PER_SLICE * cores))
        num_slices = min(
            target_slices,
            slice_limit,
            size // MIN_ROWS_PER_SLICE,
            len(sample) // max(reach, 1),
        )
        cuts = [len(sample) * index // num_slices - 1 for index in range(1, num_slices)]
        return cls(keys, order, coordinates, sample, cuts, size)

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index without shuffling."""
        return self._located(rows).drop(_POINT_COL)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows into one partition per slice."""
        return self.label(rows).repartitionById(self.count, SLICE_COL)

    def overlap(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Like ``spread``, but also replicate rows near each boundary into the adjacent slice.

        Sampled points are real rows, so a range containing ``n`` of them contains at least ``n``
        rows, and finding the rows to replicate takes no second pass. Replicas have ``OWN_COL``
        set to false.
        """
        slice_exprs = [SLICE_COL]
        if before:
            bounds_sql = _points_sql(
                [self.sample[cut - before + 1] for cut in self.cuts]
            )
            slice_exprs.append(
                f"IF({_POINT_COL} >= get({bounds_sql}, {SLICE_COL}), {SLICE_COL} + 1, NULL)"
            )
        if after:
            bounds_sql = _points_sql([self.sample[cut + after] for cut in self.cuts])
            slice_exprs.append(
                f"IF({_POINT_COL} <= get({bounds_sql}, {SLICE_COL} - 1), {SLICE_COL} - 1, NULL)"
            )
        return (
            self._located(rows)
            .selectExpr("*", f"explode(array({', '.join(slice_exprs)})) AS _home")
            .filter("_home IS NOT NULL")
            .withColumns(
                {OWN_COL: F.expr(f"_home = {SLICE_COL}"), SLICE_COL: F.col("_home")}
            )
            .drop(_POINT_COL, "_home")
            .repartitionById(self.count, SLICE_COL)
        )

    def window(self, *, descending: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        order = [F.desc(name) for name in self.order] if descending else self.order
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(*order)

    def straddles(self) -> Column:
        """Return a predicate matching rows whose key may span multiple slices."""
        if not self.keys or not self.cuts:
            return F.lit(bool(self.cuts))
        boundary_hashes = sorted({self.sample[cut][0] for cut in self.cuts})
        return F.expr(
            f"{self.coordinates[0]} IN ({', '.join(f'{key_hash}L' for key_hash in boundary_hashes)})"
        )

    def _located(self, rows: DataFrame) -> DataFrame:
        with_points = rows.selectExpr(
            "*", f"array({', '.join(self.coordinates)}) AS {_POINT_COL}"
        )
        return assign_range_index(
            with_points, _POINT_COL, [self.sample[cut] for cut in self.cuts], SLICE_COL
        )


def _sample_points(
    rows: DataFrame, coordinates: Sequence[str], num_buckets: int
) -> tuple[list[Point], int]:
    """Return a sorted uniform sample of at most ``num_buckets`` points, and the total row count.

    Rows are hashed into buckets and each bucket keeps the row with the lowest hash. Unlike
    ``DataFrame.sample``, this needs no row count up front, and it uses map-side aggregation.
    """
    names = [f"c{index}" for index in range(len(coordinates))]
    bucket_samples = (
        rows.selectExpr(*(f"{sql} AS {name}" for sql, name in zip(coordinates, names)))
        .selectExpr("*", f"xxhash64({', '.join(names)}) AS draw")
        .groupBy(F.expr(f"pmod(draw, {num_buckets})"))
        .agg(
            F.count("*").alias("n"),
            *(F.min_by(name, "draw").alias(name) for name in names),
        )
        .select("n", *names)
        .collect()
    )
    return sorted(row[1:] for row in bucket_samples), sum(
        row[0] for row in bucket_samples
    )


def _hash_keys(keys: Sequence[str]) -> list[str]:
    """Build SQL for a 128-bit hash of keys of any type. Null flags distinguish (null, x) from (x, null)."""
    hash_args = ", ".join(f"`{key}`, isnull(`{key}`)" for key in keys)
    return [f"xxhash64({seed}, {hash_args})" for seed in (1, 2)] if keys else []


def _as_integer(rows: DataFrame, name: str) -> str:
    data_type = rows.schema[name].dataType
    if isinstance(data_type, TimestampType):
        value_sql = f"unix_micros(`{name}`)"
    elif isinstance(data_type, (IntegralType, BooleanType)):
        value_sql = f"CAST(`{name}` AS BIGINT)"
    else:
        raise TypeError(
            f"cannot order by {name}: {data_type.simpleString()} is no integer or timestamp"
        )
    return f"coalesce({value_sql}, raise_error('an order column holds a null'))"


def _points_sql(points: Sequence[Point]) -> str:
    """Encode ``points`` as one SQL constant, so thousands of boundaries add one node to the plan."""
    return f"from_json('{json.dumps(points)}', 'array<array<bigint>>')"
