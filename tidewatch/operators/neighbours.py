"""Skew-safe window functions over a fixed number of preceding or following rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.plans.slicing import OWN_COL, SLICE_COL, SliceBoundaries


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Add the columns from ``build_columns(window)``, computed over each key's rows in ``order``.

    The expressions may use ``lag``, ``lead`` and row frames spanning at most ``before`` preceding
    and ``after`` following rows. ``order`` must be unique within each key. If given, ``slices``
    must have been planned on this same DataFrame, with a ``reach`` that covers those offsets.
    """
    slices = slices or SliceBoundaries.plan(df, keys, order, reach=max(before, after))
    return (
        slices.overlap(df, before, after)
        .withColumns(dict(build_columns(slices.window())))
        .filter(OWN_COL)
        .drop(SLICE_COL, OWN_COL)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` containing ``value_col`` from the key's previous row."""
    return with_bounded_window_columns(
        df,
        keys,
        order,
        lambda window: {output_col: F.lag(value_col).over(window)},
        before=1,
    )


def detect_jumps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    threshold: float,
) -> DataFrame:
    """Return rows where ``value_col`` and ``prev_<value_col>`` differ by over ``threshold``."""
    previous_col = f"prev_{value_col}"
    widened_value = F.col(value_col) + F.lit(0).cast("bigint")
    return with_previous(df, keys, order, value_col, previous_col).filter(
        F.abs(widened_value - F.col(previous_col)) > threshold
    )


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    preceding: int,
) -> DataFrame:
    """Add ``n_<value_col>`` and ``sum_<value_col>`` over the current and ``preceding`` rows."""

    def build_totals(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-preceding, 0)
        return {
            f"n_{value_col}": F.count(value_col).over(frame),
            f"sum_{value_col}": F.sum(value_col).over(frame),
        }

    return with_bounded_window_columns(df, keys, order, build_totals, before=preceding)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies the limit on the map side, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
