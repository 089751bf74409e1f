"""User-defined aggregates for streams, where Spark supports only built-in aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewatch.functions.user import (
    STATE_COL,
    Aggregate,
    finalise_states,
    compute_partial_states,
)
from tidewatch.streaming.job import MicroBatch


def update_aggregate(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregate: Aggregate,
    name: str,
) -> DataFrame:
    """Update and return the cumulative aggregate ``name`` for each key in ``rows``."""
    partial_df = batch.cache(compute_partial_states(rows, keys, value_col, aggregate))
    states_df = partial_df.unionByName(batch.state.lookup(name, partial_df, keys))
    merged_df = batch.cache(
        states_df.groupBy(*keys).agg(aggregate.merged()(STATE_COL).alias(STATE_COL))
    )
    batch.state.upsert(name, merged_df, keys)
    return finalise_states(merged_df, keys, aggregate, name)
