"""Match strictly contiguous patterns with a single shuffle and a few ``lag`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidewatch.operators.neighbours import with_bounded_window_columns
from tidewatch.patterns.pattern import Contiguity, Pattern

MAX_STAGE_SEQUENCES = 16
MAX_SEQUENCE_LENGTH = 16

StageSequence = tuple[str, ...]


def expand_stage_sequences(pattern: Pattern) -> list[StageSequence] | None:
    """Expand the pattern into all stage sequences it can match.

    Return ``None`` if the pattern is not strictly contiguous, has an unbounded, greedy or
    ``until`` step, or exceeds the limits on sequence count or length.
    """
    if pattern.links - {Contiguity.NEXT}:
        return None
    sequences: set[StageSequence] = {()}
    for step in pattern.steps:
        step_sequences = (
            [(step.name,)] if step.group is None else expand_stage_sequences(step.group)
        )
        if (
            step_sequences is None
            or step.most is None
            or step.greedy
            or step.stop is not None
        ):
            return None
        extended, sequences = sequences, (sequences if step.optional else set())
        for count in range(1, step.most + 1):
            extended = {
                prefix + suffix for prefix in extended for suffix in step_sequences
            }
            sequences = sequences | extended if count >= step.least else sequences
            if (
                max(len(sequences), len(extended)) > MAX_STAGE_SEQUENCES
                or max(map(len, extended)) > MAX_SEQUENCE_LENGTH
            ):
                return None
    return sorted(sequences - {()})


def match_adjacent(
    df: DataFrame,
    pattern: Pattern,
    sequences: Sequence[StageSequence],
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    end_condition: Column,
) -> DataFrame:
    """Return the keys and ``events`` of every match by looking back from its last row."""
    stage_bits = {stage.name: 1 << index for index, stage in enumerate(pattern.stages)}
    stage_mask = sum(
        F.when(stage.fits, stage_bits[stage.name]).otherwise(0)
        for stage in pattern.stages
    )
    df = df.withColumns({"_fits": stage_mask, "_ends": end_condition})
    max_lag = max(map(len, sequences)) - 1

    def get_lag_name(name: str, offset: int) -> str:
        return f"_back{offset}_{name}" if offset else name

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            get_lag_name(name, offset): F.lag(name, offset).over(window)
            for offset in range(1, max_lag + 1)
            for name in ("_fits", order_cols[0], *columns)
        }

    def match_sequence(sequence: StageSequence) -> Column:
        is_match, events = F.col("_ends"), []
        for offset, stage in zip(range(len(sequence) - 1, -1, -1), sequence):
            is_match &= (
                F.col(get_lag_name("_fits", offset)).bitwiseAND(stage_bits[stage]) != 0
            )
            values = (F.col(get_lag_name(name, offset)).alias(name) for name in columns)
            events.append(F.struct(F.lit(stage).alias("stage"), *values))
        if pattern.limit is not None:
            is_match &= (
                F.col(order_cols[0])
                - F.col(get_lag_name(order_cols[0], len(sequence) - 1))
                < pattern.limit
            )
        return F.when(is_match, F.array(*events))

    if max_lag:
        df = with_bounded_window_columns(
            df, keys, order_cols, build_lag_columns, before=max_lag
        )
    candidates = F.explode(F.array(*map(match_sequence, sequences))).alias("events")
    return df.select(*keys, candidates).filter(F.col("events").isNotNull())
