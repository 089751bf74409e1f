"""Tumbling and sliding windows, with late data handling.

A window fires when the watermark reaches its end and expires ``lateness`` later. A row is late
only if its window has already fired; being behind the watermark is not enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_to
from tidewatch.operators.neighbours import top_n_per_key
from tidewatch.operators.running import running, total
from tidewatch.operators.watermarks import WatermarkedRows
from tidewatch.plans.scratch import materialize

START, END = "window_start", "window_end"
WINDOWS_PER_BUCKET = 64


@dataclass(frozen=True)
class TimeWindows:
    """Windows ``[k * slide, k * slide + size)`` for integer k. Tumbling if ``slide`` is omitted."""

    size: int
    slide: int | None = None

    def __post_init__(self) -> None:
        if self.size <= 0 or self.step <= 0:
            raise ValueError("window size and slide must be positive")

    @property
    def step(self) -> int:
        return self.size if self.slide is None else self.slide

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return one row per input row and window containing its integer ``time_col``."""
        latest_start = floor_to(F.col(time_col), self.step)
        starts = [latest_start - offset for offset in range(0, self.size, self.step)]
        start = latest_start if len(starts) == 1 else F.explode(F.array(*starts))
        windowed_df = df.withColumn(START, start).withColumn(
            END, F.col(START) + self.size
        )
        return (
            windowed_df.filter(F.col(time_col) < F.col(END))
            if self.size % self.step
            else windowed_df
        )


def place(
    watermarked: WatermarkedRows, windows: TimeWindows, **thresholds: int
) -> DataFrame:
    """Assign rows to windows and add a flag column per threshold.

    Each flag is true if the watermark was at least that far past the window end on arrival.
    """
    return watermarked.flagged(
        END, thresholds, lambda df: windows.assign(df, watermarked.time)
    )


def aggregate_windows(
    watermarked: WatermarkedRows,
    keys: Sequence[str],
    windows: TimeWindows,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate per key and window, excluding rows that arrived after the window fired."""
    on_time_df = place(watermarked, windows, _fired=0).filter(~F.col("_fired"))
    return on_time_df.groupBy(*keys, START, END).agg(*aggregates)


def count_by_processing_time(
    df: DataFrame, keys: Sequence[str], time_col: str, windows: TimeWindows
) -> DataFrame:
    """Count rows as ``n`` per key and window (in seconds) of the timestamp column ``time_col``."""
    return (
        df.groupBy(
            *keys,
            F.window(time_col, f"{windows.size} seconds", f"{windows.step} seconds"),
        )
        .agg(F.count("*").alias("n"))
        .select(
            *keys,
            F.col("window.start").alias(START),
            F.col("window.end").alias(END),
            "n",
        )
    )


def compute_count_firings(
    watermarked: WatermarkedRows,
    keys: Sequence[str],
    windows: TimeWindows,
    lateness: int,
) -> DataFrame:
    """Return the count at each window firing: once on time, then once per accepted late row.

    ``late_<arrival>`` identifies the late row and is null for the on-time firing.
    """
    late_arrival_col = f"late_{watermarked.arrival}"
    increments_df = materialize(
        place(watermarked, windows, _fired=0, _forgotten=lateness)
        .filter(~F.col("_forgotten"))
        .groupBy(
            *keys,
            START,
            END,
            F.when(F.col("_fired"), F.col(watermarked.arrival)).alias(late_arrival_col),
        )
        .agg(F.count("*").alias("_added"), F.min(watermarked.arrival).alias("_first"))
    )
    kind = F.when(F.col(late_arrival_col).isNull(), "on_time").otherwise("late")
    firings_df = running(
        increments_df, [*keys, START], ["_first"], {"n": total("_added")}
    )
    return firings_df.select(
        *keys, START, END, "n", kind.alias("kind"), late_arrival_col
    )


def sweep_lateness_settings(
    watermarked: WatermarkedRows,
    windows: TimeWindows,
    delays: Sequence[int],
    latenesses: Sequence[int],
) -> DataFrame:
    """Count on-time, late and dropped rows per extra watermark delay and lateness, in one pass."""
    offsets = {delay + lateness for delay in delays for lateness in (0, *latenesses)}
    thresholds = {f"past_{offset}": offset for offset in sorted(offsets)}
    totals_df = place(watermarked, windows, **thresholds).agg(
        F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in thresholds)
    )

    def build_counts_struct(delay: int, lateness: int) -> Column:
        n_after_firing = F.col(f"past_{delay}")
        n_dropped = F.col(f"past_{delay + lateness}")
        return F.struct(
            F.lit(delay).alias("delay"),
            F.lit(lateness).alias("lateness"),
            (F.col("n") - n_after_firing).alias("n_on_time"),
            (n_after_firing - n_dropped).alias("n_late"),
            n_dropped.alias("n_dropped"),
        )

    counts_per_setting = [
        build_counts_struct(delay, lateness)
        for delay in delays
        for lateness in latenesses
    ]
    return totals_df.select(F.inline(F.array(*counts_per_setting)))


def top_items_per_window(
    df: DataFrame, item_col: str, time_col: str, windows: TimeWindows, top_n: int
) -> DataFrame:
    """Return each window's ``top_n`` most frequent items, with rank ``place`` and count ``n``.

    Ties are broken by ascending item. Rows are pre-aggregated per pane (the interval shared by
    overlapping windows), which reduces even a hot item to one row per pane. The Nth-highest count
    in any pane is a lower bound for the top N of every window containing it. Items whose total
    over nearby panes is below that bound are pruned, so the long tail is never summed per window
    and the result is still exact. Nearby panes are summed within overlapping time buckets, so no
    task processes an item's full history.
    """
    rank_order = [F.desc("n"), F.asc(item_col)]
    pane = floor_to(F.col(time_col), gcd(windows.size, windows.step)).alias("_pane")
    panes_df = materialize(df.groupBy(item_col, pane).agg(F.count("*").alias("n")))

    nth_items_df = top_n_per_key(
        panes_df, ["_pane"], rank_order, top_n, "place"
    ).filter(F.col("place") == top_n)
    lower_bounds_df = (
        windows.assign(nth_items_df, "_pane")
        .groupBy(START)
        .agg(F.max("n").alias("_bar"))
    )
    bucket_size = windows.size * WINDOWS_PER_BUCKET
    buckets = F.array(
        *(
            floor_to(F.col("_pane") - offset, bucket_size)
            for offset in (0, windows.size - 1)
        )
    )
    bucket_window = Window.partitionBy(item_col, "_era").orderBy("_pane")
    panes_df = panes_df.withColumn(
        "_era", F.explode(F.array_distinct(buckets))
    ).withColumn(
        "_nearby",
        F.sum("n").over(bucket_window.rangeBetween(-windows.size, windows.size)),
    )
    counts_df = (
        windows.assign(panes_df, "_pane")
        .filter(floor_to(F.col(START), bucket_size) == F.col("_era"))
        .join(materialize(lower_bounds_df), START, "left")
        .filter(F.isnull("_bar") | (F.col("_nearby") >= F.col("_bar")))
        .groupBy(START, END, item_col)
        .agg(F.sum("n").alias("n"))
    )
    return top_n_per_key(counts_df, [START], rank_order, top_n, "place")
