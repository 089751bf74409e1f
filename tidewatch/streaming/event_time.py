"""Event-time reordering, windows, sessions and timers for streams, using a per-row watermark.

Rows that the watermark has not passed are buffered for the next micro-batch, so state size is
bounded by the allowed out-of-orderness. Only timers also keep a history, read only for late rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import saturating_subtract
from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.running import RunningAggregate, running, cumulative_count
from tidewatch.operators.sessions import SESSION_END, SESSION_START, count_sessions
from tidewatch.operators.timers import DUE_COL, register_timers
from tidewatch.operators.watermarks import IS_FIRST_COL, WATERMARK, WatermarkedRows
from tidewatch.operators.windows import END, START, TimeWindows, place
from tidewatch.plans.scratch import materialize
from tidewatch.streaming.history import HistoryTable
from tidewatch.streaming.job import MicroBatch
from tidewatch.streaming.ordered import (
    GROUP_SIZE_COL,
    enforce_arrival_order,
    is_in_order,
    update_high_water_marks,
)


def advance_watermark(
    batch: MicroBatch,
    time_col: str,
    delay: int,
    arrival_col: str = "seq",
    *,
    flags_late: bool = False,
) -> WatermarkedRows:
    """Advance the stream's watermark and return the batch's watermarked rows.

    Call this once per batch, before the other event-time operators.

    Set ``flags_late`` if the step flags late rows, which requires the first arrival of each event
    time. The same aggregation finds the last arrival, so the high-water marks are updated without
    a second scan.
    """
    initial_watermark = batch.marks.get(WATERMARK)
    groups_df = None
    first_arrivals_df = None
    if flags_late and not batch.idle:
        by_time = batch.rows.groupBy(
            time_col, is_in_order(batch, [arrival_col]).alias("_in_order")
        )
        arrival_bounds = [
            F.min(arrival_col).alias(IS_FIRST_COL),
            F.max(arrival_col).alias(arrival_col),
        ]
        groups_df = materialize(
            by_time.agg(*arrival_bounds, F.count("*").alias(GROUP_SIZE_COL))
        )
        first_arrivals_df = groups_df.filter(
            F.col("_in_order") & F.col(time_col).isNotNull()
        ).select(time_col, IS_FIRST_COL)
    enforce_arrival_order(
        batch,
        [arrival_col],
        groups_df,
        **{WATERMARK: saturating_subtract(F.col(time_col), delay)},
    )
    return WatermarkedRows(
        batch.rows,
        time_col,
        delay,
        arrival_col,
        initial_watermark,
        batch.idle,
        first_arrivals_df,
    )


def assign_windows_with_batch_watermark(
    batch: MicroBatch, time_col: str, delay: int, windows: TimeWindows
) -> DataFrame:
    """Assign the batch's rows to open windows, advancing the watermark only between batches.

    This needs no arrival order and is the cheapest option. The trade-off is that it accepts some
    rows that the per-row watermark would drop, depending on batch boundaries.
    """
    is_closed = batch_watermark_reached(batch, F.col(END))
    update_high_water_marks(
        batch, {WATERMARK: saturating_subtract(F.col(time_col), delay)}
    )
    return windows.assign(batch.rows, time_col).filter(~is_closed)


def batch_watermark_reached(batch: MicroBatch, event_time: Column) -> Column:
    """Return whether the watermark has reached ``event_time``. Always true in the final batch."""
    watermark = batch.marks.get(WATERMARK)
    if batch.final or watermark is None:
        return F.lit(batch.final)
    return event_time <= watermark


def release_buffered_rows(
    batch: MicroBatch, state_name: str, rows: DataFrame, release_time: Column
) -> DataFrame:
    """Return rows once the watermark reaches ``release_time``; buffer the rest as ``state_name``."""
    rows = batch.cache(rows)
    is_ready = batch_watermark_reached(batch, release_time)
    batch.carry(state_name, rows.filter(~is_ready))
    return rows.filter(is_ready)


def emit_in_event_order(batch: MicroBatch, watermarked: WatermarkedRows) -> DataFrame:
    """Drop late rows and return the buffered rows that no future arrival can precede.

    Successive batches therefore return consecutive ranges in (event time, arrival) order.
    """
    on_time_df = watermarked.without_late()
    buffered_df = on_time_df.unionByName(batch.carried("unordered", on_time_df))
    return release_buffered_rows(
        batch, "unordered", buffered_df, F.col(watermarked.time)
    )


def fire_windows(
    batch: MicroBatch,
    windowed_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    allowed_lateness: int = 0,
) -> DataFrame:
    """Aggregate rows by window and return every fired window not evicted by an earlier batch.

    Without ``allowed_lateness``, each window is returned exactly once. With it, a window is
    returned until its state is evicted, and its last result is final.
    """
    partial_df = windowed_df.groupBy(*keys, START, END).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    merged_df = batch.cache(
        partial_df.unionByName(batch.carried("windows", partial_df))
        .groupBy(*keys, START, END)
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
    )
    batch.carry(
        "windows",
        merged_df.filter(
            ~batch_watermark_reached(batch, F.col(END) + allowed_lateness)
        ),
    )
    return merged_df.filter(batch_watermark_reached(batch, F.col(END)))


def fire_window_counts(
    batch: MicroBatch,
    watermarked: WatermarkedRows,
    keys: Sequence[str],
    windows: TimeWindows,
    allowed_lateness: int,
) -> DataFrame:
    """Return this batch's window firings, as defined by ``compute_count_firings``."""
    window_keys = [*keys, START, END]
    is_late = F.col("_fired")
    arrival_col = watermarked.arrival
    windowed_df = place(
        watermarked, windows, _fired=0, _forgotten=allowed_lateness
    ).filter(~F.col("_forgotten"))
    windowed_df = batch.cache(windowed_df)
    counts = {"_timely": cumulative_count(~is_late), "_all": cumulative_count()}
    fired_df = fire_windows(batch, windowed_df, keys, counts, allowed_lateness)

    already_fired = (F.col(END) <= F.lit(watermarked.start)).eqNullSafe(True)
    on_time_firings_df = fired_df.filter(
        ~already_fired & (F.col("_timely") > 0)
    ).select(*window_keys, F.col("_timely").alias("n"), F.lit("on_time").alias("kind"))
    late_df = running(
        windowed_df.filter(is_late),
        window_keys,
        [arrival_col],
        {"_left": cumulative_count()},
        descending=True,
    )
    late_firings_df = join_on_keys(late_df, fired_df, window_keys).select(
        *window_keys,
        (F.col("_all") - F.col("_left") + 1).alias("n"),
        F.lit("late").alias("kind"),
        F.col(arrival_col).alias(f"late_{arrival_col}"),
    )
    return on_time_firings_df.unionByName(late_firings_df, allowMissingColumns=True)


def close_sessions(
    batch: MicroBatch, watermarked: WatermarkedRows, keys: Sequence[str], gap: int
) -> DataFrame:
    """Return the sessions from ``count_sessions`` that closed in this batch."""
    placeholder_cols = [
        F.lit(0).cast("bigint").alias(name)
        for name in (SESSION_START, SESSION_END, "n")
    ]
    sessions_df = batch.carried(
        "sessions", watermarked.rows.select(*keys, *placeholder_cols)
    )
    if not batch.idle:
        sessions_df = count_sessions(watermarked, keys, gap, still_open=sessions_df)
    return release_buffered_rows(batch, "sessions", sessions_df, F.col(SESSION_END))


def fire_event_time_timers(
    batch: MicroBatch,
    watermarked: WatermarkedRows,
    keys: Sequence[str],
    timer_delay: int,
) -> DataFrame:
    """Register a timer ``timer_delay`` after each event and return those the watermark passed.

    Each (key, due time) pair fires once. Only a timer set in the past can have fired already, so
    only those timers' periods are read from the history.
    """
    history = HistoryTable(batch, "timers", F.col(DUE_COL))
    timer_keys = [*keys, DUE_COL]
    requested_df = watermarked.rows.select(
        *keys,
        (F.col(watermarked.time) + timer_delay).alias(DUE_COL),
        watermarked.arrival,
    )
    timers_df = requested_df.unionByName(batch.carried("timers", requested_df))
    timers_df = register_timers(
        timers_df, keys, F.col(DUE_COL), arrival=watermarked.arrival
    )
    overdue_df = requested_df.filter(F.col(DUE_COL) < F.lit(watermarked.start)).select(
        *timer_keys
    )
    timers_df = join_on_keys(
        timers_df, history.near(overdue_df), timer_keys, "left_anti"
    )
    fired_df = release_buffered_rows(batch, "timers", timers_df, F.col(DUE_COL) + 1)
    if not batch.final:
        history.add(fired_df.select(*timer_keys))
    return fired_df
