"""Distributed prefix doubling for finding duplicate substrings of a fixed length.

Two suffixes have the same rank if the prefixes compared so far are equal. Each pass pairs a
suffix's rank with the rank of the suffix a fixed offset later, range-sorts the pairs in Spark and
re-ranks them, doubling both the prefix length and the offset. Suffixes with a unique rank are
pruned. See Manber and Myers, "Suffix Arrays" (1993), and Dementiev et al., "Better External Memory
Suffix Array Construction" (2008). The sort key includes the position, so a frequent substring is
spread across tasks instead of causing skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import run_start_mask
from tidewatch.plans.scratch import materialize

RANKS_SCHEMA = "position long, rank long, left long, right long"


def find_repeated_windows(
    passages: DataFrame, length: int, seed_length: int, max_windows: int
) -> DataFrame:
    """Return ``(passage, offset)`` for each ``length``-byte window that duplicates an earlier one.

    ``passages`` has a numeric ``passage`` column that defines the order, and a ``bytes`` column
    containing up to ``max_windows`` windows. A suffix's initial rank is the 64-bit hash of its
    first ``seed_length`` bytes. ``seed_length`` must be less than ``length``.
    """
    offsets = doubling_steps(seed_length, length)
    stride = length + max_windows
    position = F.col("position")
    ranks = _rank_pairs(
        _build_initial_rank_pairs(passages, length, seed_length, offsets, stride)
    )
    for pass_num, offset in enumerate(offsets[1:], start=2):
        if ranks.isEmpty():
            break
        starts = {
            base + i
            for base in _required_suffix_offsets(offsets[pass_num:])
            for i in range(max_windows)
        }
        left = ranks.select(position, F.col("rank").alias("left"))
        right = ranks.select(
            (position - offset).alias("position"), F.col("rank").alias("right")
        )
        ranks = _rank_pairs(
            left.join(right, "position").filter((position % stride).isin(starts))
        )
    return ranks.filter(F.col("rank") < position).selectExpr(
        f"position div {stride} AS passage", f"position % {stride} AS offset"
    )


def doubling_steps(initial_length: int, target_length: int) -> list[int]:
    """Return offsets that repeatedly double ``initial_length``, capped at ``target_length``."""
    steps: list[int] = []
    while (current_length := initial_length + sum(steps)) < target_length:
        steps.append(min(current_length, target_length - current_length))
    return steps


def _required_suffix_offsets(offsets: Sequence[int]) -> list[int]:
    """Return the suffix offsets, relative to a window's start, needed by the given passes."""
    required = {0}
    for offset in offsets:
        required |= {base + offset for base in required}
    return sorted(required)


def _build_initial_rank_pairs(
    passages: DataFrame,
    length: int,
    seed_length: int,
    offsets: Sequence[int],
    stride: int,
) -> DataFrame:
    """Build the first pass's rank pairs, limited to suffixes needed by at least one window."""

    def hash_prefix(offset: int) -> Column:
        return F.xxhash64(
            F.substring("bytes", F.col("start") + offset + 1, seed_length)
        )

    last_window_start = F.length("bytes") - length
    bases = _required_suffix_offsets(offsets[1:])
    starts = [
        F.sequence(F.lit(base), F.least(last_window_start + base, F.lit(next_base - 1)))
        for base, next_base in zip(bases, [*bases[1:], stride])
    ]
    return passages.withColumn("start", F.explode(F.concat(*starts))).select(
        (F.col("passage") * stride + F.col("start")).alias("position"),
        hash_prefix(0).alias("left"),
        hash_prefix(offsets[0]).alias("right"),
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Return ``(position, rank)`` for pairs that may be duplicated.

    The rank is the minimum position with the same pair. Runs of equal pairs can cross partition
    boundaries, so their local ranks must be reconciled. Only the first and last run of each
    partition keep their pair as a join key, so the broadcast has at most two rows per partition.
    """
    ranks = materialize(
        pairs.orderBy("left", "right", "position").mapInArrow(_rank_runs, RANKS_SCHEMA)
    )
    boundary_runs = ranks.filter(F.col("position").isNull())
    min_ranks = boundary_runs.groupBy("left", "right").agg(
        F.min("rank").alias("stitched")
    )
    rank_mapping = (
        boundary_runs.join(min_ranks, ["left", "right"])
        .select("rank", "stitched")
        .distinct()
    )
    return (
        ranks.filter(F.col("position").isNotNull())
        .join(F.broadcast(materialize(rank_mapping)), "rank", "left")
        .select("position", F.coalesce("stitched", "rank").alias("rank"))
    )


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition, then emit its first and last runs as rows with a null position."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("position", "rank", "left", "right")]
    )
    first_run = last_run = None
    for batch in batches:
        position, left, right = (
            batch[name].to_numpy() for name in ("position", "left", "right")
        )
        starts = np.flatnonzero(run_start_mask(left, right))
        sizes = np.diff(starts, append=len(batch))
        ranks = position[starts]
        if last_run and (last_run["left"], last_run["right"]) == (left[0], right[0]):
            ranks[0] = last_run["rank"]
        first_run = first_run or {"rank": ranks[0], "left": left[0], "right": right[0]}
        last_run = {"rank": ranks[-1], "left": left[-1], "right": right[-1]}

        keep_mask = np.repeat(sizes > 1, sizes)
        keep_mask[[0, -1]] = True
        nulls = pa.nulls(keep_mask.sum(), pa.int64())
        yield pa.record_batch(
            [position[keep_mask], ranks.repeat(sizes)[keep_mask], nulls, nulls], schema
        )
    if first_run:
        yield pa.RecordBatch.from_pylist([first_run, last_run], schema)
