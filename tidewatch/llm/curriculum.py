"""Mix data sources using target weights that change over the course of training.

Each source has a piecewise-linear schedule, defined by weights at evenly spaced points from the
start of training to the end. The schedule's integral is the source's overall weight. The integral
up to a given time, scaled to the source's token target, is its cumulative token demand. Documents
within a source are placed in a seeded random order, so each covers a known range of that demand.
Inverting the demand curve gives a document's time in training, and the total demand across all
sources at that time gives its position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.running import running, cumulative_count
from tidewatch.plans.scratch import materialize

# Each source's random order is split into 2 ** SHARD_BITS even shards, which are summed separately.
SHARD_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``.

    ``targets`` has ``source``, ``source_size``, ``weight`` and ``target``. ``sequence`` has one row
    per sampled document and epoch, range-sorted by ``position``. Its columns are ``document`` (the
    input row as a struct), ``size``, the zero-based ``epoch`` and ``position`` (the cumulative
    number of training tokens at the document's midpoint).
    """

    targets: DataFrame
    sequence: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The input rows in training order, with one row for each time a document is sampled."""
        return self.sequence.select("document.*")


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> Mixture:
    """Sample ``budget_ratio`` times the corpus token count according to per-source schedules.

    ``schedules`` has one row per ``source``, with ``weights`` arrays of equal length. Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    Documents are never split, so a source deviates from its target by at most half a document.

    Null is treated as a regular source, and sources with no schedule or no tokens are skipped.
    Null or negative sizes count as 0. Duplicate rows and rows with null ids are separate documents.
    The order depends on ``seed`` and the ids, not on partitioning; ties are broken by source and
    id. Other columns are preserved inside ``document``, regardless of name. Empty input produces
    empty output.
    """
    if budget_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be positive"
        )
    random_key = F.xxhash64(F.lit(seed), id_col)
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.col(id_col).alias("id"),
        _null_safe_source_key(source_col),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        random_key.alias("draw"),
        F.shiftright(random_key, 64 - SHARD_BITS).alias("shard"),
    )
    shards = materialize(
        keyed_docs.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"))
    )
    sources = materialize(_with_schedules(shards, schedules))
    sources = sources.withColumn(
        "target", _compute_token_targets(sources, budget_ratio, max_epochs)
    )

    shards = shards.withColumn(
        "before", _exclusive_prefix_sum("shard_size", ["key"], ["shard"])
    )
    offset_in_shard = _exclusive_prefix_sum(
        "size", ["key", "shard"], ["draw", "id", "size"]
    )
    sampled_docs = (
        keyed_docs.withColumn("in_shard", offset_in_shard)
        .join(shards.join(sources, "key").filter(F.col("target") > 0), ["key", "shard"])
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)))
        )
        .withColumn(
            "demand", F.expr("epoch * source_size + before + in_shard + size / 2")
        )
        .filter(F.col("demand") < F.col("target"))
    )
    sequence = (
        _with_position(sampled_docs, _compute_total_rates(sources))
        .orderBy("position", "key", "id", "epoch")
        .select("document", "size", "epoch", "position")
    )
    return Mixture(
        sources.select("key.source", "source_size", "weight", "target"), sequence
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, in code point order with null last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    ordered = sources.orderBy(F.asc_nulls_last("source"))
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    numbered = running(ordered, [], ["place"], {"number": cumulative_count()})
    weights = F.lit([[float(weight) for weight in schedule] for schedule in schedules])
    schedule_index = (F.col("number") - 1) % len(schedules)
    return materialize(
        numbered.select("source", weights[schedule_index].alias("weights"))
    )


def _null_safe_source_key(column: str) -> Column:
    """Wrap the source in a struct to create a null-safe join key."""
    return F.struct(F.col(column).cast("string").alias("source")).alias("key")


def _exclusive_prefix_sum(column: str, keys: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - F.col(column)


def _with_schedules(shards: DataFrame, schedules: DataFrame) -> DataFrame:
    """Validate the schedules and join them to each source's total size.

    Also add ``areas``, the cumulative integral of ``weights``, and the mean ``weight``.
    """
    weights = F.col("weights")
    schedules = schedules.select(
        _null_safe_source_key("source"), weights.cast("array<double>")
    )
    is_valid = F.forall(
        weights, lambda w: F.coalesce((w >= 0) & (w < math.inf), F.lit(False))
    )
    min_length, max_length, all_valid, keys_unique = schedules.agg(
        F.min(F.size(weights)),
        F.max(F.size(weights)),
        F.bool_and(F.coalesce(is_valid, F.lit(False))),
        F.count("*") == F.count_distinct("key"),
    ).first()
    if all_valid is not None and not (
        all_valid and keys_unique and min_length == max_length >= 2
    ):
        raise ValueError(
            "each source needs one schedule of equally many, non-negative weights"
        )

    num_steps = (max_length or 2) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), F.lit(num_steps)),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return (
        shards.groupBy("key")
        .agg(F.sum("shard_size").alias("source_size"))
        .join(schedules.withColumn("areas", areas), "key", "left")
        .withColumn(
            "weight", F.coalesce(F.element_at("areas", -1) / num_steps, F.lit(0.0))
        )
    )


def _compute_token_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> Column:
    """Allocate the token budget across sources by water-filling.

    Increase the tokens per unit of weight until the uncapped sources use up the remaining budget.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining = F.sum("source_size") * float(budget_ratio) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        updated = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if updated is None or updated <= tokens_per_weight:
            return F.least(cap, weight * tokens_per_weight)
        tokens_per_weight = updated


def _compute_total_rates(sources: DataFrame) -> list[float]:
    """Return the combined sampling rate, in tokens per schedule step, at each schedule point."""
    scale = F.col("target") / F.element_at("areas", -1)
    rates = (
        sources.filter(F.col("target") > 0)
        .select(F.posexplode(F.transform("weights", lambda weight: weight * scale)))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    return [rate for _, rate in sorted(rates)] or [0.0, 0.0]


def _with_position(sampled_docs: DataFrame, rates: list[float]) -> DataFrame:
    """Add ``position``, the total demand across sources when a row's source reaches ``demand``.

    Within a step, cumulative demand is ``a * x + (b - a) * x ** 2 / 2`` for weights from a to b.
    The quadratic is solved in a form that remains valid when ``a == b`` or ``a == 0``.
    """
    area, step, residual, x = (F.col(name) for name in ("area", "step", "rest", "x"))
    a = F.col("weights")[step]
    b = F.col("weights")[step + 1]
    root = F.try_divide(
        2 * residual, a + F.sqrt(F.greatest(a * a + 2 * (b - a) * residual, F.lit(0.0)))
    )
    num_prior_points = F.size(
        F.filter("areas", lambda cumulative_area: cumulative_area < area)
    )
    rate = F.lit(rates)
    total = F.lit(
        list(accumulate((sum(pair) / 2 for pair in pairwise(rates)), initial=0.0))
    )
    position = total[step] + rate[step] * x + (rate[step + 1] - rate[step]) * x * x / 2
    return (
        sampled_docs.withColumn(
            "area", F.try_divide("demand", "target") * F.element_at("areas", -1)
        )
        .withColumn("step", F.greatest(num_prior_points - 1, F.lit(0)))
        .withColumn("rest", area - F.col("areas")[step])
        .withColumn("x", F.coalesce(root, F.lit(0.0)))
        .withColumn("position", position)
    )
