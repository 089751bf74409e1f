"""Running aggregates and adjacent-row comparisons across micro-batches.

Each operator prepends a few state rows that summarise a key's history to the batch, then drops
them from the result. State is read and rewritten only for the keys present in the batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.neighbours import top_n_per_key
from tidewatch.operators.running import RunningAggregate, running, running_top_n
from tidewatch.plans.slicing import SliceBoundaries, build_sort_key
from tidewatch.streaming.job import MicroBatch

IS_NEW_COL = "_fresh"
GROUP_SIZE_COL = "_group_size"
OUT_OF_ORDER_TABLE = "out_of_order"

logger = logging.getLogger(__name__)


def is_in_order(batch: MicroBatch, order: Sequence[str]) -> Column:
    """Return whether a row sorts after all earlier batches. Call before ``enforce_arrival_order``."""
    sort_key = build_sort_key(batch.rows, order)
    last_arrival = batch.marks.get("arrival")
    return (
        F.lit(True)
        if last_arrival is None
        else sort_key > F.lit(last_arrival).cast("array<long>")
    )


def enforce_arrival_order(
    batch: MicroBatch,
    order: Sequence[str],
    groups_df: DataFrame | None = None,
    **mark_exprs: Column,
) -> None:
    """Filter ``batch.rows`` to the rows that sort after all earlier batches by ``order``.

    The rest can no longer be processed in order, so they go to the ``out_of_order`` output table.
    The same pass applies ``update_high_water_marks`` to ``mark_exprs`` and detects an idle batch.

    If given, the pre-aggregated ``groups_df`` is scanned instead of the rows. Each group must be
    entirely in or out of order, and hold its rows' maximum ``order`` and ``mark_exprs`` values and
    their count in ``GROUP_SIZE_COL``.
    """
    sort_key = build_sort_key(batch.rows, order)
    last_arrival = batch.marks.get("arrival")
    in_order = is_in_order(batch, order)
    mark_exprs = {
        name: F.when(in_order, expr)
        for name, expr in {"arrival": sort_key, **mark_exprs}.items()
    }
    row_count = F.lit(1) if groups_df is None else F.col(GROUP_SIZE_COL)
    [out_of_order_count] = update_high_water_marks(
        batch, mark_exprs, F.sum(F.when(~in_order, row_count)), rows=groups_df
    )
    batch.idle = batch.marks["arrival"] == last_arrival
    if out_of_order_count:
        logger.warning(
            "batch %d: %d rows landed too late, see %s",
            batch.number,
            out_of_order_count,
            OUT_OF_ORDER_TABLE,
        )
        batch.output.append(OUT_OF_ORDER_TABLE, batch.rows.filter(~in_order))
        batch.rows = batch.rows.filter(in_order)


def update_high_water_marks(
    batch: MicroBatch,
    mark_exprs: Mapping[str, Column],
    *extra_aggs: Column,
    rows: DataFrame | None = None,
) -> Sequence:
    """Advance each high-water mark to its expression's maximum over ``rows`` (default: the batch).

    Return the values of ``extra_aggs``, computed in the same pass.
    """
    rows = batch.rows if rows is None else rows
    aggregates = [*map(F.max, mark_exprs.values()), *extra_aggs]
    results = [None] * len(aggregates) if batch.idle else rows.agg(*aggregates).first()
    for name, batch_max in zip(mark_exprs, results):
        candidates = [
            value for value in (batch.marks.get(name), batch_max) if value is not None
        ]
        batch.marks[name] = max(candidates, default=None)
    return results[len(mark_exprs) :]


def update_running_aggregates(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    state_name: str = "totals",
) -> DataFrame:
    """Apply ``running`` incrementally across batches, keeping one state row per key."""
    input_cols = {column: f"_input_{column}" for column in aggregates}
    new_df = rows.withColumns(
        {input_cols[c]: _to_column(agg.value) for c, agg in aggregates.items()}
    )
    inputs_df = new_df.select(*keys, *order, *input_cols.values())
    state_df = batch.cache(batch.state.lookup(state_name, inputs_df, keys))

    # Take the minimum of each order column so the state row sorts before all future rows.
    min_order_cols = [F.min(column).alias(column) for column in order]
    totals = [
        agg.aggregate(input_cols[c]).alias(input_cols[c])
        for c, agg in aggregates.items()
    ]
    batch.state.upsert(
        state_name,
        inputs_df.unionByName(state_df).groupBy(*keys).agg(*min_order_cols, *totals),
        keys,
    )

    resumed_aggs = {
        column: agg.of(input_cols[column]) for column, agg in aggregates.items()
    }
    slices = SliceBoundaries.plan(rows, keys, order)
    running_df = running(
        union_with_history(state_df, new_df), keys, order, resumed_aggs, slices=slices
    )
    return running_df.filter(IS_NEW_COL).drop(IS_NEW_COL, *input_cols.values())


def update_running_top(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``running_top_n`` incrementally across batches."""
    combined_df = with_ranked_history(
        batch, rows, keys, [F.desc(value_col), *order], len(output_cols), "leaders"
    )
    return (
        running_top_n(combined_df, keys, order, value_col, output_cols)
        .filter(IS_NEW_COL)
        .drop(IS_NEW_COL)
    )


def apply_with_lookback(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an ``operator`` that reads at most ``lookback`` prior rows and keeps its input columns."""
    return (
        operator(with_history(batch, rows, keys, order, lookback))
        .filter(IS_NEW_COL)
        .drop(IS_NEW_COL)
    )


def with_history(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Union ``rows`` with their keys' previous ``lookback`` rows. ``IS_NEW_COL`` flags new rows."""
    return with_ranked_history(
        batch, rows, keys, [F.desc(name) for name in order], lookback, "history"
    )


def with_ranked_history(
    batch: MicroBatch,
    rows: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[Column | str],
    n: int,
    state_name: str,
) -> DataFrame:
    """Union ``rows`` with their keys' top ``n`` earlier rows by ``ranking``.

    One pass finds the batch's own top rows, which supply the lookup keys and are the only new
    rows that can enter the state.
    """
    batch_top_df = batch.cache(top_n_per_key(rows, keys, ranking, n, "slot"))
    history_df = batch.cache(
        batch.state.lookup(state_name, batch_top_df, keys).drop("slot")
    )
    merged_top_df = top_n_per_key(
        batch_top_df.drop("slot").unionByName(history_df), keys, ranking, n, "slot"
    )
    batch.state.upsert(state_name, merged_top_df, [*keys, "slot"])
    batch.await_writes()
    return union_with_history(history_df, rows)


def union_with_history(history_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Union the inputs, with ``IS_NEW_COL`` true for ``rows`` and false for ``history_df``."""
    new_df = rows.withColumn(IS_NEW_COL, F.lit(True))
    return new_df.unionByName(
        history_df.withColumn(IS_NEW_COL, F.lit(False)), allowMissingColumns=True
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
