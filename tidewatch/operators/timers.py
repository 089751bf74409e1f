"""Per-key timers represented as rows: registration, due times and cancellation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidewatch.functions.times import add_seconds
from tidewatch.operators.chains import (
    ANCHOR_COL,
    MAX_FOLDED_ROWS,
    first_at_or_after,
    select_greedily,
)
from tidewatch.operators.neighbours import with_bounded_window_columns
from tidewatch.operators.running import cumulative_min, running
from tidewatch.operators.watermarks import WatermarkedRows
from tidewatch.plans.scratch import materialize
from tidewatch.plans.slicing import SliceBoundaries

DUE_COL = "due"


def register_timers(
    rows: DataFrame, keys: Sequence[str], due_time: Column, *, arrival: str = "seq"
) -> DataFrame:
    """Return one timer per key and ``due_time``, with the first arrival that registered it."""
    return rows.groupBy(*keys, due_time.alias(DUE_COL)).agg(
        F.min(arrival).alias(arrival)
    )


def compute_event_time_timers(
    watermarked: WatermarkedRows, keys: Sequence[str], wait: int
) -> DataFrame:
    """Compute timers that are due at each row's event time plus ``wait``.

    ``fired_<arrival>`` identifies the row that advanced the watermark past the due time. An overdue
    timer fires on the row that registered it. It is null if the timer only fires at end of input.
    """
    arrival = watermarked.arrival
    due_time = F.col(watermarked.time) + wait
    crossings = watermarked.passages(
        DUE_COL, {"_passed": 1}, lambda rows: rows.withColumn(DUE_COL, due_time)
    )
    fired_arrival = F.when(F.col("_passed").isNotNull(), F.greatest(arrival, "_passed"))
    return (
        register_timers(watermarked.rows, keys, due_time, arrival=arrival)
        .join(crossings, DUE_COL, "left")
        .select(*keys, DUE_COL, arrival, fired_arrival.alias(f"fired_{arrival}"))
    )


def find_rising_level_timers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    level_col: str,
    seconds: float,
    *,
    passive: Column | None = None,
    fold_limit: int = MAX_FOLDED_ROWS,
) -> DataFrame:
    """Return the rows that registered a timer that was never cancelled, with its ``due`` time.

    ``order[0]`` must be a timestamp column. A key's first row and every row that increases
    ``level_col`` register a timer, unless one is pending. Any other row cancels a timer that is not
    yet due. A ``passive`` row does neither and only sets the baseline level for the next row.
    """
    if seconds <= 0:
        raise ValueError("a timer must run for a positive time")
    timestamp_col = order[0]
    due_time = add_seconds(F.col(timestamp_col), seconds)
    slices = SliceBoundaries.plan(rows, keys, order, reach=2)

    # The increases before a cancelling row form a run. Only those due by the cancellation matter,
    # and among them each timer is registered by the first increase after the previous timer fired.
    run_keys = [*keys, "_setback"]
    due_before_cancel = F.col("_setback").isNull() | (
        due_time <= F.col("_setback")[timestamp_col]
    )

    # A run's last increase propagates the cancellation to earlier ones, so keep it if any exist.
    increases = _rises(rows, slices, level_col, passive)
    increases = materialize(
        increases.filter(due_before_cancel | ~F.col("_after_setback")).drop(
            "_after_setback"
        )
    )
    next_cancellation = {"_setback": cumulative_min("_setback")}
    runs = running(
        increases, keys, order, next_cancellation, descending=True, slices=slices
    )
    candidates = materialize(
        runs.filter(F.col("_active") & due_before_cancel).drop("_active")
    )

    def starts_new_timer(anchor: Column, row: Column) -> Column:
        return row[timestamp_col] >= add_seconds(anchor[timestamp_col], seconds)

    def find_successors(df: DataFrame) -> DataFrame:
        positions = df.select(*run_keys, *order)
        probes = positions.withColumn("_at", due_time)
        targets = positions.withColumn("_at", F.col(timestamp_col))
        return first_at_or_after(probes, targets, run_keys, order, "_at")

    anchored = select_greedily(
        candidates,
        run_keys,
        order,
        starts_new_timer,
        find_successors,
        fold_limit=fold_limit,
    )
    is_anchor = F.struct(*order) == F.struct(
        *(F.col(ANCHOR_COL)[name].alias(name) for name in order)
    )
    return anchored.filter(is_anchor).select(*rows.columns, due_time.alias(DUE_COL))


def _rises(
    rows: DataFrame, slices: SliceBoundaries, level_col: str, passive: Column | None
) -> DataFrame:
    """Return the increasing and passive rows, annotated with adjacent cancelling rows.

    A cancelling row is an active row that does not increase the level. ``_setback`` holds the next
    row's sort key if that row cancels, and ``_after_setback`` is true if the previous row does.
    """
    keys, order = slices.keys, slices.order

    def compare_adjacent_rows(window: WindowSpec) -> dict[str, Column]:
        prev_level = F.lag(level_col).over(window)
        prev_cancels = F.lag("_active").over(window) & (
            prev_level <= F.lag(level_col, 2).over(window)
        )
        next_cancels = F.lead("_active").over(window) & (
            F.lead(level_col).over(window) <= F.col(level_col)
        )
        next_position = F.struct(
            *(F.lead(name).over(window).alias(name) for name in order)
        )
        return {
            "_rises": F.coalesce(F.col(level_col) > prev_level, F.lit(True)),
            "_after_setback": F.coalesce(prev_cancels, F.lit(False)),
            "_setback": F.when(next_cancels, next_position),
        }

    flagged = rows.withColumn("_active", F.lit(True) if passive is None else ~passive)
    compared = with_bounded_window_columns(
        flagged, keys, order, compare_adjacent_rows, before=2, after=1, slices=slices
    )
    return compared.filter(F.col("_rises") | ~F.col("_active")).drop("_rises")
