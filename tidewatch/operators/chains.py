"""Greedy selection: take a group's first row, then each row eligible after the last selected one.

Re-arming timers and sessions that extend backwards both follow this rule. It is sequential, so it
cannot be expressed as a window function. Small groups are folded as bounded-length arrays. Large
groups stay distributed and are resolved by pointer doubling in O(log n) joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.running import cumulative_max, cumulative_min, running
from tidewatch.plans.scratch import materialize

MAX_FOLDED_ROWS = 512
ANCHOR_COL = "_anchor"
NEXT = "_next"


def select_greedily(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    is_eligible: Callable[[Column, Column], Column],
    build_links: Callable[[DataFrame], DataFrame],
    *,
    fold_limit: int = MAX_FOLDED_ROWS,
) -> DataFrame:
    """Add ``ANCHOR_COL``: the non-key columns of the last selected row at or before each row.

    ``is_eligible(anchor, row)`` is the selection predicate on two such structs. ``build_links``
    applies the same rule to large groups: it returns each row's keys and ``order_cols`` with
    ``NEXT``, a struct of the next eligible row's ``order_cols``. ``df`` is read multiple times.
    """
    fields = [
        *order_cols,
        *(name for name in df.columns if name not in (*keys, *order_cols)),
    ]
    large_groups = (
        df.groupBy(*keys).count().filter(F.col("count") > fold_limit).select(*keys)
    )
    if large_groups.isEmpty():
        return _select_by_fold(df, keys, fields, is_eligible)
    large_groups = materialize(large_groups)
    small_df = join_on_keys(df, large_groups, keys, "left_anti")
    large_df = materialize(join_on_keys(df, large_groups, keys, "left_semi"))
    large_result = _select_by_pointer_doubling(
        large_df, keys, order_cols, fields, build_links(large_df)
    )
    return _select_by_fold(small_df, keys, fields, is_eligible).unionByName(
        large_result
    )


def first_at_or_after(
    queries: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    as_of_col: str,
) -> DataFrame:
    """Add ``NEXT`` to each query row using a forward as-of lookup.

    ``NEXT`` is the minimum ``order_cols`` struct among candidates with the same key whose
    ``as_of_col`` is at or after the query's.
    """
    combined = queries.withColumn("_offers", F.lit(False)).unionByName(
        candidates.withColumn("_offers", F.lit(True))
    )
    next_candidate = cumulative_min(F.when(F.col("_offers"), F.struct(*order_cols)))
    scanned = running(
        combined,
        keys,
        [as_of_col, "_offers", *order_cols],
        {NEXT: next_candidate},
        descending=True,
    )
    return scanned.filter(~F.col("_offers")).drop("_offers")


def _select_by_fold(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    is_eligible: Callable[[Column, Column], Column],
) -> DataFrame:
    def append_anchor(acc: Column, row: Column) -> Column:
        anchor = F.element_at(acc, -1)
        return F.concat(
            acc, F.array(F.when(is_eligible(anchor, row), row).otherwise(anchor))
        )

    members = F.col("_members")
    anchors = F.aggregate(
        F.slice(members, 2, F.size(members)), F.array(F.get(members, 0)), append_anchor
    )
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_members"))
        .select(*keys, F.inline(F.arrays_zip(members, anchors.alias(ANCHOR_COL))))
        .select(*keys, "_members.*", ANCHOR_COL)
    )


def _select_by_pointer_doubling(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    fields: Sequence[str],
    links: DataFrame,
) -> DataFrame:
    """Add ``ANCHOR_COL`` by pointer doubling over ``links``.

    After k iterations each link spans 2^k steps and the first 2^k rows of every chain are known.
    """
    sort_key = F.struct(*order_cols)
    join_keys = [*keys, "_node"]
    selected = df.groupBy(*keys).agg(F.min(sort_key).alias("_node"))
    links = materialize(
        links.select(*keys, sort_key.alias("_node"), NEXT).dropna(subset=[NEXT])
    )
    while True:
        outgoing_links = join_on_keys(links, selected, join_keys, "left_semi")
        frontier = materialize(outgoing_links.select(*keys, F.col(NEXT).alias("_node")))
        if frontier.isEmpty():
            break
        selected = selected.unionByName(frontier)
        first_hop = links.withColumnsRenamed({"_node": "_origin"}).withColumnRenamed(
            NEXT, "_node"
        )
        links = materialize(
            join_on_keys(first_hop, links, join_keys).select(
                *keys, F.col("_origin").alias("_node"), NEXT
            )
        )
    flagged = join_on_keys(
        df.withColumn("_node", sort_key),
        selected.withColumn("_taken", F.lit(True)),
        join_keys,
        "left",
    )
    anchor = cumulative_max(F.when(F.col("_taken"), F.struct(*fields)))
    return running(materialize(flagged), keys, order_cols, {ANCHOR_COL: anchor}).drop(
        "_node", "_taken"
    )
