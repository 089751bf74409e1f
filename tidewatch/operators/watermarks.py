"""Per-row watermarks: how far event time had advanced when each row arrived.

Spark's streaming watermark advances once per micro-batch, so the rows it drops depend on batch
boundaries. This watermark depends only on arrival order, so results are deterministic. Event times,
delays and window sizes are integers in the same unit, usually epoch seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import LONG_MAX, saturating_subtract
from tidewatch.operators.running import cumulative_max, cumulative_min, running
from tidewatch.plans.scratch import materialize
from tidewatch.plans.slicing import SliceBoundaries

WATERMARK = "watermark"
IS_FIRST_COL = "_first"
MAX_BROADCAST_INSTANTS = 1_000_000

DataFrameTransform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class WatermarkedRows:
    """Rows with a watermark, defined as the maximum ``time`` of earlier arrivals minus ``delay``.

    The first row has no watermark unless ``start`` carries one over from earlier input.
    Two optional hints avoid scanning ``rows``: ``is_empty`` marks the input as known to be empty,
    and ``firsts`` is a materialized table of each non-null ``time`` in the input with its first
    arrival in ``IS_FIRST_COL``.
    """

    rows: DataFrame
    time: str
    delay: int
    arrival: str = "seq"
    start: int | None = None
    is_empty: bool = False
    firsts: DataFrame | None = None

    def stamped(self, *, keep_slice: bool = False) -> DataFrame:
        """Add the ``watermark`` at each row's arrival. This shuffles all rows into slices."""
        prior_max_time = {WATERMARK: cumulative_max(self.time).before()}
        rows = running(
            self.rows, [], [self.arrival], prior_max_time, keep_slice=keep_slice
        )
        watermark = F.greatest(
            saturating_subtract(F.col(WATERMARK), self.delay), F.lit(self.start)
        )
        return rows.withColumn(WATERMARK, watermark)

    def audited(self) -> DataFrame:
        """Extend ``stamped`` with ``disorder`` (out-of-orderness) and the late flag ``behind``."""
        lag = F.col(WATERMARK).cast("decimal(20)") - F.col(self.time)
        disorder = F.least(
            F.greatest(lag + self.delay, F.lit(0)), F.lit(LONG_MAX)
        ).cast("long")
        return self.stamped().withColumns(
            {"disorder": disorder, "behind": _is_true(lag > 0)}
        )

    def without_late(self) -> DataFrame:
        """Drop rows whose event time is earlier than their watermark."""
        return (
            self.flagged(self.time, {"_late": 1}).filter(~F.col("_late")).drop("_late")
        )

    def flagged(
        self,
        time_col: str,
        offsets: Mapping[str, int],
        transform: DataFrameTransform = _identity,
    ) -> DataFrame:
        """Add a flag per offset, true if ``watermark >= time_col + offset`` when the row arrived.

        ``transform`` must derive ``time_col`` (e.g. a window end) from the event time alone. The
        watermark crosses each threshold at one known arrival, so rows only need to be compared with
        that arrival and do not have to be shuffled.
        """
        if self.is_empty:
            return transform(self.rows).withColumns(
                dict.fromkeys(offsets, F.lit(False))
            )
        crossings = self.passages(time_col, offsets, transform)
        flags = {
            name: _is_true(F.col(name) < F.col(self.arrival))
            | _is_true(F.try_add(time_col, F.lit(offset)) <= F.lit(self.start))
            for name, offset in offsets.items()
        }
        rows = transform(self.rows)
        return (
            rows.join(crossings, time_col, "left")
            .withColumns(flags)
            .select(*rows.columns, *flags)
        )

    def passages(
        self,
        time_col: str,
        offsets: Mapping[str, int],
        transform: DataFrameTransform = _identity,
    ) -> DataFrame:
        """Return the arrival that advances the watermark to each ``time_col + offset``, or null.

        The table's size scales with the time range, not the data volume. A small table is computed
        in a single slice and given a broadcast hint; a larger one is materialized and joined
        normally.
        """
        first_arrivals = self.firsts
        if first_arrivals is None:
            first_arrivals = materialize(
                self.rows.groupBy(self.time).agg(
                    F.min(self.arrival).alias(IS_FIRST_COL)
                )
            )
        candidates = first_arrivals.select(
            saturating_subtract(F.col(self.time), self.delay).alias("_at"), IS_FIRST_COL
        )
        probes = (
            transform(first_arrivals.select(self.time))
            .select(time_col)
            .withColumn("_margin", F.explode(F.lit(sorted(set(offsets.values())))))
            .withColumn("_at", F.try_add(time_col, "_margin"))
            .dropna(subset=["_at"])
        )
        combined = candidates.unionByName(probes, allowMissingColumns=True)
        combined = combined.withColumn("_offers", F.isnull("_margin"))
        order = ["_at", "_offers"]
        slices = SliceBoundaries.plan(combined, [], order)
        can_broadcast = slices.size <= MAX_BROADCAST_INSTANTS
        slices = replace(slices, cuts=[]) if can_broadcast else slices
        crossing_cols = [
            F.min(F.when(F.col("_margin") == offset, F.col(IS_FIRST_COL))).alias(name)
            for name, offset in offsets.items()
        ]
        crossings = (
            running(
                combined,
                [],
                order,
                {IS_FIRST_COL: cumulative_min(IS_FIRST_COL)},
                descending=True,
                slices=slices,
            )
            .filter(~F.col("_offers"))
            .groupBy(time_col)
            .agg(*crossing_cols)
        )
        return F.broadcast(crossings) if can_broadcast else materialize(crossings)


def watermark_reached(threshold: Column) -> Column:
    """Check whether the watermark added by ``stamped`` is at or past ``threshold``. Never null."""
    return _is_true(F.col(WATERMARK) >= threshold)


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
