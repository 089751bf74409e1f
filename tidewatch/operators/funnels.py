"""Funnel analysis: each key's progress through an ordered sequence of steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_on_keys


def compute_funnel(
    df: DataFrame, keys: Sequence[str], time_col: str, steps: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key that entered the funnel, with a flag for each step reached in order.

    Events with equal times count as in order. Each step depends only on the earliest qualifying
    time of the previous one, so the state is one row per key and events are never joined pairwise.
    """
    (first_step, first_condition), *middle_steps, (last_step, last_condition) = (
        steps.items()
    )
    progress = (
        df.filter(first_condition | last_condition)
        .groupBy(*keys)
        .agg(
            F.min(F.when(first_condition, F.col(time_col))).alias("_since"),
            F.max(F.when(last_condition, F.col(time_col))).alias("_closed"),
        )
        .filter(F.col("_since").isNotNull())
        .withColumn(first_step, F.lit(True))
    )
    for name, condition in middle_steps:
        candidates = df.filter(condition).select(*keys, time_col)
        earliest = F.min(F.when(F.col(time_col) >= F.col("_since"), F.col(time_col)))
        progress = (
            join_on_keys(progress, candidates.distinct(), keys, "left")
            .groupBy(*(column for column in progress.columns if column != "_since"))
            .agg(earliest.alias("_since"), earliest.isNotNull().alias(name))
        )
    is_completed = F.coalesce(F.col("_closed") >= F.col("_since"), F.lit(False))
    return progress.withColumn(last_step, is_completed).select(*keys, *steps)
