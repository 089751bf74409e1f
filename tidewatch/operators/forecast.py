"""Fit a first-order autoregressive (AR(1)) model per key and evaluate it on later rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.neighbours import with_previous
from tidewatch.plans.scratch import materialize


def fit_autoregression(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    is_train: Column,
    min_pairs: int = 10,
) -> DataFrame:
    """Fit ``value = intercept + slope * previous value`` by least squares.

    Rows matching ``is_train`` are used for fitting; the rest are used only for ``test_mae``, the
    mean absolute error. A key needs at least ``min_pairs`` training pairs and two distinct lagged
    values among them.
    """
    pairs = materialize(
        with_previous(df, keys, order_cols, value_col, "x")
        .filter(F.col("x").isNotNull())
        .groupBy(*keys, is_train.alias("trains"), "x", F.col(value_col).alias("y"))
        .agg(F.count("*").alias("n"))
    )
    models = materialize(_fit_least_squares(pairs.filter("trains"), keys, min_pairs))
    error = F.abs(F.col("y") - F.col("intercept") - F.col("slope") * F.col("x"))
    test_metrics = (
        join_on_keys(pairs.filter(~F.col("trains")), models, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_test"),
            (F.sum(error * F.col("n")) / F.sum("n")).alias("test_mae"),
        )
    )
    return (
        join_on_keys(models, test_metrics, keys, "left")
        .fillna({"n_test": 0})
        .select(*keys, "n_train", "n_test", "slope", "intercept", "test_mae")
    )


def _fit_least_squares(
    pairs: DataFrame, keys: Sequence[str], min_pairs: int
) -> DataFrame:
    """Fit a slope and intercept per key from integer pairs.

    Moments are computed as exact decimals to avoid catastrophic cancellation in the slope.
    """

    def moment(*factors: str) -> Column:
        term = F.col("n").cast("decimal(38,0)")
        for factor in factors:
            term = term * F.col(factor)
        return F.sum(term)

    n = moment()
    sum_x = moment("x")
    sum_y = moment("y")
    denominator = (n * moment("x", "x") - sum_x * sum_x).cast("double")
    slope = F.try_divide(
        (n * moment("x", "y") - sum_x * sum_y).cast("double"), denominator
    )
    intercept = (sum_y.cast("double") - slope * sum_x) / F.sum("n")
    return (
        pairs.groupBy(*keys)
        .agg(
            F.sum("n").alias("n_train"),
            slope.alias("slope"),
            intercept.alias("intercept"),
        )
        .filter((F.col("n_train") >= min_pairs) & F.col("slope").isNotNull())
    )
