"""Find the rows that partial matches may still need, so that a stream can evict the rest.

Placeholder rows that match every stage are appended to each key's rows. They complete any partial
match that can still be completed, and the earliest row of those matches is the retention cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import LONG_MAX
from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.neighbours import with_previous
from tidewatch.patterns.matching import EVENTS, find_matches
from tidewatch.patterns.pattern import Pattern, Step
from tidewatch.plans.scratch import materialize

AHEAD = "_ahead"


def retain_partial_match_rows(
    df: DataFrame,
    pattern: Pattern,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
) -> DataFrame:
    """Return the rows of ``df`` needed to find all matches that end in future rows.

    Only the first of consecutive rows irrelevant to every stage is kept, so that the rows on
    either side do not become adjacent.
    """
    order_cols = [time_col, arrival_col]
    group_keys = [*keys, "_all"]
    search_df = df.withColumns({AHEAD: F.lit(False), "_all": F.lit(0)})
    arrivals = F.sequence(
        F.lit(LONG_MAX - _min_full_match_length(pattern) + 1), F.lit(LONG_MAX)
    )
    placeholders_df = (
        search_df.select(*group_keys)
        .distinct()
        .withColumn(arrival_col, F.explode(arrivals))
    )
    placeholders_df = placeholders_df.withColumns(
        {AHEAD: F.lit(True), time_col: F.lit(LONG_MAX)}
    )
    search_df = materialize(
        search_df.unionByName(placeholders_df, allowMissingColumns=True)
    )

    partial_matches_df = find_matches(
        search_df,
        _allow_placeholder_rows(pattern),
        group_keys,
        order_cols,
        columns=order_cols,
        ending=F.col(AHEAD),
    )
    first_event = F.get(EVENTS, 0).dropFields("stage")
    cutoffs_df = materialize(
        partial_matches_df.groupBy(*group_keys).agg(F.min(first_event).alias("_cut"))
    )
    predicates = [
        predicate
        for stage in pattern.stages
        for predicate in (stage.condition, stage.stop)
    ]
    is_relevant = reduce(
        or_, (predicate for predicate in predicates if predicate is not None)
    )
    flagged_df = search_df.filter(~F.col(AHEAD)).withColumn("_matters", is_relevant)
    flagged_df = with_previous(flagged_df, keys, order_cols, "_matters", "_separates")
    candidates_df = join_on_keys(
        flagged_df.filter("_matters OR _separates"), cutoffs_df, group_keys
    )
    return candidates_df.filter(F.struct(*order_cols) >= F.col("_cut")).select(
        *df.columns
    )


def _min_full_match_length(pattern: Pattern) -> int:
    """Return the minimum match length with no step skipped, enough to complete any partial match."""
    return sum(
        step.least * (1 if step.group is None else _min_full_match_length(step.group))
        for step in pattern.steps
    )


def _allow_placeholder_rows(pattern: Pattern) -> Pattern:
    """Relax the pattern so that placeholder rows match every stage and never exclude a match."""

    def relax_step(step: Step) -> Step:
        if step.group is not None:
            return replace(step, group=_allow_placeholder_rows(step.group))
        stop = None if step.stop is None else ~F.col(AHEAD) & step.stop
        return replace(
            step, condition=F.col(AHEAD) | step.condition, stop=stop, greedy=False
        )

    return replace(pattern, steps=tuple(map(relax_step, pattern.steps)))
