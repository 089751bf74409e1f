"""Temporal joins: as-of joins, control timeline lookups and interval joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_to
from tidewatch.operators.running import cumulative_max, running
from tidewatch.plans.scratch import materialize
from tidewatch.plans.slicing import assign_range_index

MAX_BROADCAST_CONTROLS = 10_000


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named ``keys`` with null-safe equality. Supports inner and left-sided joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the key's latest ``right`` row at or before each ``left`` row's time.

    Ties on ``time_col`` are broken by the greatest ``value_cols``, compared in the given order.
    Unmatched rows get nulls. Both sides are unioned and ordered by time, which avoids a pairwise
    join and lets a hot key be split as in any other running aggregate.
    """
    # Salt with a hash so that a slice boundary can fall between left rows with the same time.
    probes = left.withColumns(
        {"_asks": F.lit(True), "_spread": F.xxhash64(*left.columns)}
    )
    candidates = right.select(
        *keys,
        time_col,
        F.lit(False).alias("_asks"),
        F.xxhash64(*value_cols).alias("_spread"),
        F.struct(time_col, *value_cols).alias("_offer"),
    )
    combined = materialize(probes.unionByName(candidates, allowMissingColumns=True))
    filled = running(
        combined,
        keys,
        [time_col, "_asks", "_spread"],
        {"_found": cumulative_max("_offer")},
    )
    matched_cols = [F.col("_found")[name].alias(name) for name in value_cols]
    return filled.filter("_asks").select(*left.columns, *matched_cols)


def asof_join_controls(
    df: DataFrame,
    controls: DataFrame,
    timestamp_col: str,
    value_cols: Sequence[str],
    *,
    broadcast_limit: int = MAX_BROADCAST_CONTROLS,
) -> DataFrame:
    """As-of join on ``timestamp_col`` against a single control timeline that applies to all rows.

    A timeline with at most ``broadcast_limit`` distinct timestamps is broadcast, so ``df`` is not
    shuffled. A larger one falls back to ``asof_join``.
    """
    timeline = controls.groupBy(
        F.array(F.unix_micros(timestamp_col) - 1).alias("_after")
    ).agg(F.max(F.struct(*value_cols)).alias("_control"))
    boundaries = sorted(
        row[0] for row in timeline.select("_after").take(broadcast_limit + 1)
    )
    if len(boundaries) > broadcast_limit:
        return asof_join(df, controls, [], timestamp_col, value_cols)
    periods = assign_range_index(timeline, "_after", boundaries, "_period").select(
        (F.col("_period") + 1).alias("_period"), "_control.*"
    )
    timestamped = df.withColumn("_now", F.array(F.unix_micros(timestamp_col)))
    indexed = assign_range_index(timestamped, "_now", boundaries, "_period")
    return indexed.join(F.broadcast(periods), "_period", "left").select(
        *df.columns, *value_cols
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Inner join on ``keys`` where ``lower <= right_time - left_time <= upper``.

    The join key includes a time bucket as wide as the interval. Each left row probes at most two
    buckets, so a hot key is partitioned by time and rows that are far apart are never compared.
    """
    if lower > upper:
        raise ValueError("the interval is empty")
    width = upper - lower + 1
    first_bucket, last_bucket = (
        floor_to(F.col(left_time) + offset, width) for offset in (lower, upper)
    )
    probes = left.withColumn(
        "_bucket", F.explode(F.array_distinct(F.array(first_bucket, last_bucket)))
    )
    candidates = right.withColumn("_bucket", floor_to(F.col(right_time), width))
    in_interval = (F.col(right_time) - F.col(left_time)).between(lower, upper)
    return (
        probes.join(candidates, [*keys, "_bucket"]).filter(in_interval).drop("_bucket")
    )
