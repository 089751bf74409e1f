"""Unbounded repetitions, represented by their endpoints instead of full event lists.

A run of m matching rows contains about m * m / 2 matches of "two or more". These operators derive
those matches from row ranks and never build an array of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_div
from tidewatch.operators.joins import asof_join, join_on_keys
from tidewatch.operators.running import cumulative_max, running, cumulative_count
from tidewatch.plans.scratch import materialize

STARTS_PER_BLOCK = 32


def count_runs_by_start(
    matching_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    least: int,
    limit: int,
) -> DataFrame:
    """Count the matches of ``least`` or more consecutive rows of ``matching_df`` per start row.

    ``n_matches`` counts all matches and ``n_within`` those with a duration below ``limit``.
    ``last_within`` holds the ``order_cols`` of the last row of the longest match within the limit.
    """
    time_col = order_cols[0]
    ranked_df = materialize(
        running(
            matching_df,
            keys,
            order_cols,
            {"_left": cumulative_count()},
            descending=True,
        )
    )
    last_per_time_df = ranked_df.groupBy(*keys, F.col(time_col).alias("_until")).agg(
        F.min("_left").alias("_left_at_end"),
        F.max(F.struct(*order_cols)).alias("last_within"),
    )
    starts_df = ranked_df.filter(F.col("_left") >= least).withColumn(
        "_until", F.col(time_col) + limit - 1
    )
    joined_df = asof_join(
        starts_df, last_per_time_df, keys, "_until", ["_left_at_end", "last_within"]
    )
    n_within = F.greatest(F.col("_left") - F.col("_left_at_end") - least + 2, F.lit(0))
    return joined_df.select(
        *matching_df.columns,
        (F.col("_left") - least + 1).alias("n_matches"),
        n_within.alias("n_within"),
        F.when(n_within > 0, F.col("last_within")).alias("last_within"),
    )


def summarize_runs_until(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    condition: Column,
    stop: Column,
    least: int,
) -> DataFrame:
    """Summarize ``find_run_spans`` per ``first`` row: ``n_matches`` and the longest span's ``last``."""
    is_stop = F.col("_stops")
    sort_key = F.struct(*order_cols)
    # Scanning in descending order, a run's last row has the fewest matching rows remaining.
    end_candidate = F.struct(
        "_stops_left", (-F.col("_left")).alias("minus_left"), sort_key.alias("place")
    )
    ranked_df = running(
        _filter_matching_or_stop_rows(df, keys, order_cols, condition, stop),
        keys,
        order_cols,
        {"_left": cumulative_count(~is_stop), "_stops_left": cumulative_count(is_stop)},
        then={"_end": cumulative_max(F.when(~is_stop, end_candidate))},
        descending=True,
    )
    n_matches = F.col("_left") + F.col("_end.minus_left") - least + 2
    return ranked_df.filter(~is_stop & (n_matches > 0)).select(
        *keys,
        sort_key.alias("first"),
        n_matches.alias("n_matches"),
        F.col("_end.place").alias("last"),
    )


def find_run_spans(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    condition: Column,
    stop: Column,
    least: int,
) -> DataFrame:
    """Return every span of ``least`` or more successive matching rows with no ``stop`` row in it.

    ``first`` and ``last`` hold the ``order_cols`` of the span's endpoints and ``n`` is its length.
    Each end row is joined to small blocks of candidate start rows, so the cost is proportional to
    the output size and a long run is distributed across many tasks.
    """
    is_stop = F.col("_stops")
    ranked_df = running(
        _filter_matching_or_stop_rows(df, keys, order_cols, condition, stop),
        keys,
        order_cols,
        {"_rank": cumulative_count(~is_stop)},
        then={
            "_before_run": cumulative_max(F.when(is_stop, F.col("_rank")).otherwise(0))
        },
    ).filter(~is_stop)

    run_keys = [*keys, "_before_run"]
    sort_key = F.struct(*order_cols)
    min_start = F.col("_before_run") + 1
    max_start = F.col("_rank") - least + 1
    blocks = F.sequence(
        floor_div(min_start, STARTS_PER_BLOCK), floor_div(max_start, STARTS_PER_BLOCK)
    )
    ends_df = ranked_df.filter(min_start <= max_start).select(
        *run_keys, "_rank", sort_key.alias("last"), F.explode(blocks).alias("_block")
    )
    starts_df = ranked_df.select(
        *run_keys,
        F.col("_rank").alias("_start"),
        sort_key.alias("first"),
        floor_div(F.col("_rank"), STARTS_PER_BLOCK).alias("_block"),
    )
    return (
        join_on_keys(ends_df, starts_df, [*run_keys, "_block"])
        .select(
            *keys, "first", "last", (F.col("_rank") - F.col("_start") + 1).alias("n")
        )
        .filter(F.col("n") >= least)
    )


def _filter_matching_or_stop_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    condition: Column,
    stop: Column,
) -> DataFrame:
    return df.filter(condition | stop).select(
        *keys, *order_cols, stop.eqNullSafe(True).alias("_stops")
    )
