"""Running aggregates: one output row per input row, aggregating its key's rows up to that point.

Each slice is aggregated with a regular window function. The few keys that span a slice boundary
also get per-slice totals, and the aggregate of the preceding slices (the prefix) is merged into
their rows. This takes one shuffle of the data regardless of key skew, and also works without keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.plans.scratch import materialize
from tidewatch.plans.slicing import SLICE_COL, SliceBoundaries


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged by the same function. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True

    def before(self) -> RunningAggregate:
        """Return a copy that excludes the current row, so it is null on a key's first row."""
        return replace(self, includes_row=False)

    def of(self, value: Column | str) -> RunningAggregate:
        """Return a copy that aggregates a different column."""
        return replace(self, value=value)


def total(value: Column | str) -> RunningAggregate:
    """Build a cumulative sum. Integers are summed as 64-bit values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def cumulative_count(condition: Column | None = None) -> RunningAggregate:
    """Build a cumulative count of all rows, or of those matching ``condition``."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def cumulative_max(value: Column | str) -> RunningAggregate:
    """Build a cumulative maximum. Use ``struct(rank, payload)`` to select a whole row."""
    return RunningAggregate(value, F.max, F.greatest)


def cumulative_min(value: Column | str) -> RunningAggregate:
    """Build a cumulative minimum. Use ``struct(order, payload)`` to select the first row."""
    return RunningAggregate(value, F.min, F.least)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
    *,
    then: Mapping[str, RunningAggregate] | None = None,
    descending: bool = False,
    slices: SliceBoundaries | None = None,
    keep_slice: bool = False,
) -> DataFrame:
    """Add one column per running aggregate in ``folds``. Null keys are grouped like any other.

    ``then`` holds second-stage aggregates that read the results of ``folds`` and share the shuffle.
    The result does not depend on ``slices``, so they may be planned on a cheaper, similar table.
    ``keep_slice`` retains ``SLICE_COL``, which can be grouped on without another shuffle.
    """
    slices = slices or SliceBoundaries.plan(rows, keys, order)
    drop_cols = [] if keep_slice else [SLICE_COL]
    window = slices.window(descending=descending)
    result = _aggregate_within_slice(slices.spread(rows), window, folds)
    if slices.count == 1:
        return _aggregate_within_slice(result, window, then or {}).drop(*drop_cols)
    spanning_rows = slices.label(rows.filter(slices.straddles()))
    result = _merge_slice_prefixes(
        result,
        _compute_slice_prefixes(spanning_rows, keys, folds, descending),
        keys,
        folds,
    )
    if then:
        result = materialize(_aggregate_within_slice(result, window, then))
        prefixes = _compute_slice_prefixes(
            result.filter(slices.straddles()), keys, then, descending
        )
        result = _merge_slice_prefixes(result, materialize(prefixes), keys, then)
    return result.drop(*drop_cols)


def running_top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the running top N values in descending order, one per column in ``output_cols``.

    Duplicate values occupy separate ranks, and a column is null until there are enough values.
    """
    slices = SliceBoundaries.plan(rows, keys, order)
    rank_window = Window.partitionBy(*keys, SLICE_COL).orderBy(F.desc(value_col))
    slice_top_n = (
        slices.label(rows.filter(slices.straddles()))
        .withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") <= len(output_cols))
    )
    prefixes = (
        _cascade_running_max(
            slice_top_n,
            _slice_summary_window(keys).orderBy(SLICE_COL, "_rank"),
            value_col,
            output_cols,
        )
        .filter(F.col("_rank") == 1)
        .select(*keys, SLICE_COL, *(_prefix_column_name(name) for name in output_cols))
    )
    local_top_n = _cascade_running_max(
        slices.spread(rows), slices.window(), value_col, output_cols
    )
    joined = _join_slice_prefixes(
        local_top_n.select(*rows.columns, SLICE_COL, *output_cols), prefixes, keys
    )
    merged = F.sort_array(
        F.array(*output_cols, *map(_prefix_column_name, output_cols)), asc=False
    )
    return joined.withColumn("_top", merged).select(
        *rows.columns,
        *(F.col("_top")[index].alias(name) for index, name in enumerate(output_cols)),
    )


def running_distinct_count(
    rows: DataFrame,
    order: str,
    value_col: str,
    name: str,
    *,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``, the exact running count of distinct non-null values in ``value_col``.

    If ``among`` is given, only values present in it are counted. A marker row is inserted before
    each value's first occurrence and the markers are counted. This avoids joining the input on
    ``value_col`` and the skew that a frequent value would cause.
    """
    first_seen = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.min(order).alias(order))
    )
    if among is not None:
        first_seen = first_seen.join(among, value_col)
    combined = rows.withColumn("_is_row", F.lit(True)).unionByName(
        first_seen.select(order, F.lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    slices = SliceBoundaries.plan(combined.filter("_is_row"), [], [order, "_is_row"])
    counted = running(
        combined,
        [],
        slices.order,
        {name: cumulative_count(~F.col("_is_row"))},
        slices=slices,
    )
    return counted.filter("_is_row").drop("_is_row")


def changelog(
    rows: DataFrame, value_col: str, previous_col: str, is_first: Column
) -> DataFrame:
    """Convert a running value into a changelog of additions and retractions, marked by ``is_add``.

    A key's first row adds its value. A later row that changes it retracts ``previous_col`` and adds
    the new value, so applying the changelog always leaves one row per key.
    """
    is_changed = ~F.col(value_col).eqNullSafe(F.col(previous_col))
    return (
        rows.filter(is_first | is_changed)
        .withColumn("is_add", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(F.col("is_add") | ~is_first)
        .withColumn(
            value_col,
            F.when(F.col("is_add"), F.col(value_col)).otherwise(F.col(previous_col)),
        )
        .drop(previous_col)
    )


def _prefix_column_name(name: str) -> str:
    return f"_earlier_{name}"


def _cumulative_frame(window: WindowSpec, includes_row: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)


def _slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Partition slice summaries by key. With no keys, the slice count bounds the one partition."""
    return Window.partitionBy(*(keys or [F.col(SLICE_COL) >= 0]))


def _aggregate_within_slice(
    rows: DataFrame, window: WindowSpec, folds: Mapping[str, RunningAggregate]
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                _cumulative_frame(window, agg.includes_row)
            )
            for name, agg in folds.items()
        }
    )


def _compute_slice_prefixes(
    spanning_rows: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, RunningAggregate],
    descending: bool,
) -> DataFrame:
    """For each key and slice, aggregate all of the key's preceding slices."""
    slice_totals = spanning_rows.groupBy(*keys, SLICE_COL).agg(
        *(
            agg.aggregate(agg.value).alias(_prefix_column_name(name))
            for name, agg in folds.items()
        )
    )
    return _aggregate_within_slice(
        slice_totals,
        _slice_summary_window(keys).orderBy(
            F.desc(SLICE_COL) if descending else SLICE_COL
        ),
        {
            _prefix_column_name(name): agg.of(_prefix_column_name(name)).before()
            for name, agg in folds.items()
        },
    )


def _merge_slice_prefixes(
    rows: DataFrame,
    prefixes: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    merged_cols = {
        name: agg.combine(F.col(_prefix_column_name(name)), F.col(name))
        for name, agg in folds.items()
    }
    return (
        _join_slice_prefixes(rows, prefixes, keys)
        .withColumns(merged_cols)
        .drop(*map(_prefix_column_name, folds))
    )


def _join_slice_prefixes(
    rows: DataFrame, prefixes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``prefixes`` on key and slice using a broadcast.

    Only one key spans each boundary, so the broadcast side has fewer than ``2 * MAX_SLICES`` rows.
    """
    aliases = {name: f"_carried_{name}" for name in (*keys, SLICE_COL)}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    broadcast_prefixes = F.broadcast(prefixes.withColumnsRenamed(aliases))
    return rows.join(broadcast_prefixes, join_condition, "left").drop(*aliases.values())


def _cascade_running_max(
    rows: DataFrame, window: WindowSpec, value_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Compute a running maximum per rank, passing each comparison's smaller value to the next."""
    rows = rows.withColumn("_contender", F.col(value_col))
    for name in output_cols:
        prev_max = F.col(_prefix_column_name(name))
        candidate = F.col("_contender")
        rows = rows.withColumn(
            _prefix_column_name(name),
            F.max(candidate).over(_cumulative_frame(window, False)),
        )
        smaller = F.when(prev_max <= candidate, prev_max).when(
            candidate < prev_max, candidate
        )
        rows = rows.withColumns(
            {name: F.greatest(prev_max, candidate), "_contender": smaller}
        )
    return rows
