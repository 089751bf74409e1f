"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, precision: int = 14
) -> DataFrame:
    """Return the row count ``n`` and a HyperLogLog ``sketch`` of ``value_col`` for each key.

    A sketch has at most ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    sketch = F.hll_sketch_agg(value_col, precision)
    return df.groupBy(*keys).agg(F.count("*").alias("n"), sketch.alias("sketch"))


def estimate_distinct(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, returning the row count ``n`` and the estimate ``n_distinct``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), estimate.alias("n_distinct")
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return each key's non-null count ``n`` and one approximate quantile per named probability.

    Quantiles are actual input values, not interpolated.
    """
    quantiles = F.percentile_approx(
        value_col, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    quantile_cols = [
        F.col("_found")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.count(value_col).alias("n"), quantiles.alias("_found"))
        .select(*keys, "n", *quantile_cols)
    )


def find_frequent_items(df: DataFrame, item_col: str, share: float) -> DataFrame:
    """Return the heavy hitters with their estimated count ``n`` and the ``total`` row count.

    Every item with a relative frequency of at least ``share`` is reported, and none below half of
    it. The sketch's error is at most ``3.5 / num_counters`` of the total, and ``num_counters`` is
    chosen to keep that under a quarter of ``share``.
    """
    num_counters = math.ceil(16 / share)
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias(
        "sketch"
    )
    total_count = F.sum("total").alias("total")
    # Merge per-task sketches in two levels so that no reducer has to read one from every task.
    sketches = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(`{item_col}`, {num_counters})").alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        sketches.groupBy(F.lit("all"))
        .agg(merged_sketch, total_count)
        .select(F.inline(top_items).alias(item_col, "n"), "total")
        .filter(F.col("n") >= F.col("total") * (0.75 * share))
    )
