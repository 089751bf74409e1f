"""Processing-time windows and timers.

Spark runs a micro-batch only when a source has new data. A heartbeat source therefore adds one
row per trigger, so that processing time advances while the input is idle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import add_seconds
from tidewatch.operators.neighbours import with_previous
from tidewatch.operators.timers import (
    DUE_COL,
    find_rising_level_timers,
    register_timers,
)
from tidewatch.operators.windows import (
    END,
    START,
    TimeWindows,
    count_by_processing_time,
)
from tidewatch.streaming.job import MicroBatch
from tidewatch.streaming.ordered import IS_NEW_COL, enforce_arrival_order, with_history

CLOCK, HEARTBEAT = "proc_time", "heartbeat"
PROCESSING_TIME_ORDER = [CLOCK, "seq"]


def with_processing_time(rows: DataFrame) -> DataFrame:
    """Add rows flagged as ``heartbeat`` and set ``proc_time`` to the micro-batch start time.

    Spark logs that timestamp with the batch, so a replayed batch gets the same values.
    """
    heartbeats_df = (
        rows.sparkSession.readStream.format("rate-micro-batch")
        .load(rowsPerBatch=1, numPartitions=1)
        .select(F.col("value").alias("seq"), F.lit(True).alias(HEARTBEAT))
    )
    events_df = rows.drop(CLOCK).withColumn(HEARTBEAT, F.lit(False))
    return events_df.unionByName(heartbeats_df, allowMissingColumns=True).withColumn(
        CLOCK, F.now()
    )


def advance_processing_time(batch: MicroBatch) -> DataFrame:
    """Advance the clock to the batch's latest ``proc_time`` and return its non-heartbeat rows."""
    now, is_event = F.unix_micros(CLOCK), F.lit(True)
    if HEARTBEAT in batch.rows.columns:
        # Keep processing time monotonic even if the wall clock is set back.
        monotonic_now = F.greatest(now, F.lit((batch.marks.get("clock") or 0) + 1))
        batch.rows = batch.rows.withColumn(CLOCK, F.timestamp_micros(monotonic_now))
        is_event = ~F.col(HEARTBEAT)
    last_input_time = batch.marks.pop("last_input", None)
    enforce_arrival_order(
        batch, PROCESSING_TIME_ORDER, clock=now, last_input=F.when(is_event, now)
    )
    batch.idle = batch.marks["last_input"] is None
    if batch.idle:
        batch.marks["last_input"] = last_input_time or batch.marks["clock"]
    return batch.rows.filter(is_event & F.lit(not batch.idle)).drop(HEARTBEAT)


def emit_due_rows(
    batch: MicroBatch, state_name: str, rows: DataFrame, due_col: str = DUE_COL
) -> DataFrame:
    """Return the rows whose ``due_col`` time has been reached and buffer the rest as ``state_name``."""
    now = batch.marks["clock"]
    is_due = (
        F.lit(True) if batch.final or now is None else F.unix_micros(due_col) <= now
    )
    rows = batch.cache(rows)
    batch.carry(state_name, rows.filter(~is_due))
    batch.await_writes()
    return rows.filter(is_due)


def close_processing_time_windows(
    batch: MicroBatch, rows: DataFrame, keys: Sequence[str], windows: TimeWindows
) -> DataFrame:
    """Return the counts of the processing-time windows that closed in this batch."""
    partial_df = count_by_processing_time(rows, keys, CLOCK, windows)
    combined_df = partial_df.unionByName(batch.carried("clock_windows", partial_df))
    counts_df = combined_df.groupBy(*keys, START, END).agg(F.sum("n").alias("n"))
    return emit_due_rows(batch, "clock_windows", counts_df, END)


def fire_rising_alarms(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    level_col: str,
    seconds: float,
) -> DataFrame:
    """Return the timers from ``find_rising_level_timers`` that fired in this batch.

    Each pending timer is restored as the row that registered it, and each key's last level as a
    passive row.
    """
    pending_df = batch.carried("armed", rows.withColumn(DUE_COL, F.col(order[0])))
    if batch.idle:
        return emit_due_rows(batch, "armed", pending_df)
    levels_df = with_history(batch, rows, keys, order, 1).withColumn(
        "_passive", ~F.col(IS_NEW_COL)
    )
    combined_df = levels_df.drop(IS_NEW_COL).unionByName(
        pending_df.drop(DUE_COL).withColumn("_passive", F.lit(False))
    )
    timers_df = find_rising_level_timers(
        combined_df,
        keys,
        [*order, "_passive"],
        level_col,
        seconds,
        passive=F.col("_passive"),
    )
    return emit_due_rows(batch, "armed", timers_df.drop("_passive"))


def fire_processing_time_timers(
    batch: MicroBatch, rows: DataFrame, keys: Sequence[str], seconds: float
) -> DataFrame:
    """Register a timer ``seconds`` after each row's ``proc_time`` and return the timers now due."""
    requested_df = rows.select(
        *keys, add_seconds(F.col(CLOCK), seconds).alias(DUE_COL), "seq"
    )
    timers_df = register_timers(
        requested_df.unionByName(batch.carried("markers", requested_df)),
        keys,
        F.col(DUE_COL),
    )
    return emit_due_rows(batch, "markers", timers_df)


def track_inactivity_gaps(
    batch: MicroBatch, rows: DataFrame, keys: Sequence[str], seconds: float
) -> DataFrame:
    """Return the inactivity gaps of at least ``seconds`` that opened or closed in this batch.

    Each gap has ``last_seq`` (the preceding row), ``opened_at`` and ``closed_at`` (null while open).
    """
    arrivals_df = rows.select(*keys, *PROCESSING_TIME_ORDER)
    last_seq = F.col("_last.seq").alias("last_seq")
    opened_at = add_seconds(F.col("_last")[CLOCK], seconds).alias("opened_at")

    combined_df = with_history(batch, arrivals_df, keys, PROCESSING_TIME_ORDER, 1)
    sort_key = F.struct(*PROCESSING_TIME_ORDER)
    closed_gaps_df = (
        with_previous(
            combined_df.withColumn("_place", sort_key),
            keys,
            PROCESSING_TIME_ORDER,
            "_place",
            "_last",
        )
        .select(*keys, last_seq, opened_at, F.col(CLOCK).alias("closed_at"))
        .filter(F.col("opened_at") <= F.col("closed_at"))
    )
    new_timeouts_df = arrivals_df.withColumn("_last", sort_key).select(
        *keys, last_seq, opened_at
    )
    timeouts_df = (
        new_timeouts_df.union(batch.carried("watches", new_timeouts_df))
        .groupBy(*keys)
        .agg(F.max(F.struct("opened_at", "last_seq")).alias("_latest"))
        .select(*keys, "_latest.last_seq", "_latest.opened_at")
    )
    open_gaps_df = emit_due_rows(batch, "watches", timeouts_df, "opened_at")
    return closed_gaps_df.unionByName(open_gaps_df, allowMissingColumns=True)
