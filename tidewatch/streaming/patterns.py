"""Pattern matching on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_on_keys
from tidewatch.patterns import Pattern, find_matches
from tidewatch.patterns.adjacent import expand_stage_sequences
from tidewatch.patterns.matching import optimize_search
from tidewatch.patterns.unfinished import retain_partial_match_rows
from tidewatch.streaming.event_time import (
    advance_watermark,
    batch_watermark_reached,
    emit_in_event_order,
)
from tidewatch.streaming.job import MicroBatch
from tidewatch.streaming.ordered import IS_NEW_COL, union_with_history, with_history


def find_new_matches(
    batch: MicroBatch,
    pattern: Pattern,
    keys: Sequence[str],
    time_col: str,
    delay: int,
    *,
    arrival_col: str = "seq",
) -> DataFrame:
    """Return the matches that became final in this batch, in the format of ``find_matches``.

    Rows more than ``delay`` behind the latest event time are dropped. The rest are buffered until
    no future arrival can precede them, so a match is never retracted.
    """
    order = [time_col, arrival_col]
    ready_df = emit_in_event_order(
        batch, advance_watermark(batch, time_col, delay, arrival_col)
    )
    ready_df, pattern = optimize_search(ready_df, pattern)
    combined_df = _with_match_history(batch, ready_df, pattern, keys, order)
    return find_matches(
        combined_df,
        pattern,
        keys,
        order,
        columns=ready_df.columns,
        ending=F.col(IS_NEW_COL),
    )


def _with_match_history(
    batch: MicroBatch,
    ready_df: DataFrame,
    pattern: Pattern,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the earlier rows that may start a new match, and save those the next batch needs.

    The pattern's time limit or fixed length bounds this state. Without either, only the rows of
    partial matches are retained.
    """
    if pattern.limit is not None:
        combined_df = union_with_history(batch.carried("recent", ready_df), ready_df)
        is_expired = batch_watermark_reached(batch, F.col(order[0]) + pattern.limit)
        batch.carry("recent", combined_df.filter(~is_expired).drop(IS_NEW_COL))
        return combined_df
    stage_sequences = expand_stage_sequences(pattern)
    if stage_sequences:
        return with_history(
            batch, ready_df, keys, order, max(map(len, stage_sequences)) - 1
        )
    pending_df = batch.carried("unfinished", ready_df)
    inactive_df = pending_df.limit(0)
    if keys:
        active_keys_df = ready_df.select(*keys).distinct()
        pending_df, inactive_df = (
            join_on_keys(pending_df, active_keys_df, keys, how)
            for how in ("semi", "anti")
        )
    combined_df = batch.cache(union_with_history(pending_df, ready_df))
    if not batch.final:
        retained_df = retain_partial_match_rows(
            combined_df.drop(IS_NEW_COL), pattern, keys, *order
        )
        batch.carry("unfinished", retained_df.unionByName(inactive_df))
    return combined_df
