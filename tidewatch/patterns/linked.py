"""Match arbitrary patterns using joins on running counts.

One running aggregate gives every row its position and, per stage, its rank: the number of matching
rows so far. "The next row" and "the first later matching row" then become equi-joins on those
values. Matches are built backwards from their last row, with one join per row or per unbounded
repetition of a stage, so no task has to hold all of a key's events. Patterns with such a repetition
are matched as rank spans, and events are fetched at the end, for complete matches only.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_div
from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.routing import union_all
from tidewatch.operators.running import (
    cumulative_max,
    cumulative_min,
    running,
    cumulative_count,
)
from tidewatch.patterns.pattern import Contiguity, Pattern, Step
from tidewatch.plans.scratch import materialize
from tidewatch.plans.slicing import MAX_SLICES, SLICE_COL

MAX_JOINS_IN_ONE_PLAN = 4
RANKS_PER_BLOCK = 32


class _MatchSuffixes(NamedTuple):
    """Match suffixes that start at ``stage`` and follow their predecessor with contiguity ``link``.

    ``rows`` has the keys, ``events``, ``_last_time``, ``_tight`` and ``_head`` (the first row's
    markers). If the pattern has an unbounded stage, ``events`` holds rank spans instead of rows.
    """

    rows: DataFrame
    stage: Step
    link: Contiguity


def match_linked(
    df: DataFrame,
    pattern: Pattern,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    end_condition: Column,
) -> DataFrame:
    """Return the keys and ``events`` of every match."""
    if Contiguity.ANY_LATER in pattern.links and pattern.limit is None:
        raise ValueError(
            "followed_by_any pairs rows without bound unless the pattern has within"
        )
    matcher = _SuffixMatcher(
        _index_candidate_rows(df, pattern, keys, order_cols, columns, end_condition),
        pattern,
        keys,
    )
    match_dfs = [
        suffix.rows for suffix in matcher.prepend_steps(pattern.steps, [None]) if suffix
    ]
    matches_df = union_all(match_dfs or [matcher.endings(pattern.stages[-1]).limit(0)])
    matches_df = matches_df.select(*keys, "events")
    if matcher.by_spans:
        matches_df = matcher.fetch_events(matches_df)
    # A repeated variable-length group can produce the same match in several ways, so deduplicate.
    has_repeated_group = any(
        step.group is not None and step.most != 1 for step in pattern.walk()
    )
    return matches_df.distinct() if has_repeated_group else matches_df


def _marker_name(kind: str, pattern: Pattern, stage: Step) -> str:
    return f"_{kind}{pattern.stages.index(stage)}"


def _index_candidate_rows(
    df: DataFrame,
    pattern: Pattern,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    end_condition: Column,
) -> DataFrame:
    """Return the keys, ``_event`` payload and ``_marks`` markers of rows that match any stage."""
    row_markers: dict[str, Column] = {
        "_ends": end_condition,
        "_time": F.col(order_cols[0]),
    }
    aggregates = {
        "_position": cumulative_count(),
        "_home": cumulative_max(SLICE_COL),
        "_origin": cumulative_min(SLICE_COL),
    }
    run_boundaries = {}
    matches_any_stage = matches_any_stop = F.lit(False)
    for stage in pattern.stages:
        is_match = F.col(_marker_name("fits", pattern, stage))
        row_markers[_marker_name("fits", pattern, stage)] = stage.fits
        aggregates[_marker_name("rank", pattern, stage)] = cumulative_count(is_match)
        aggregates[_marker_name("last_home", pattern, stage)] = cumulative_max(
            F.when(is_match, F.col(SLICE_COL))
        ).before()
        matches_any_stage |= is_match
        if stage.stop is not None:
            aggregates[_marker_name("stops", pattern, stage)] = cumulative_count(
                stage.stop
            )
            matches_any_stop |= stage.stop
        if stage.most is None:
            stop = F.lit(False) if stage.stop is None else stage.stop
            breaks_run = ~is_match if stage.repeat_link is Contiguity.NEXT else stop
            boundary_rank = F.when(
                breaks_run, F.col(_marker_name("rank", pattern, stage))
            ).otherwise(0)
            run_boundaries[_marker_name("before_run", pattern, stage)] = cumulative_max(
                boundary_rank
            )
    df = df.withColumns(row_markers)
    if Contiguity.NEXT not in pattern.links:
        df = df.filter(matches_any_stage | matches_any_stop)
    markers = F.struct(*row_markers, *aggregates, *run_boundaries)
    return materialize(
        running(df, keys, order_cols, aggregates, then=run_boundaries)
        .filter(matches_any_stage)
        .select(*keys, F.struct(*columns).alias("_event"), markers.alias("_marks"))
    )


def _block_range(first_rank: Column, last_rank: Column) -> Column:
    return F.sequence(
        floor_div(first_rank, RANKS_PER_BLOCK), floor_div(last_rank, RANKS_PER_BLOCK)
    )


class _SuffixMatcher:
    """Extends lists of match suffixes backwards. ``None`` in a list represents the empty suffix."""

    def __init__(
        self, numbered: DataFrame, pattern: Pattern, keys: Sequence[str]
    ) -> None:
        self.numbered = numbered
        self.pattern = pattern
        self.keys = keys
        self.by_spans = any(stage.most is None for stage in pattern.stages)

    def prepend_steps(
        self, steps: Sequence[Step], suffixes: list[_MatchSuffixes | None]
    ) -> list[_MatchSuffixes | None]:
        for step in reversed(steps):
            suffixes = _merge_suffixes(
                self._prepend_repeats(step, suffixes)
                + (suffixes if step.optional else [])
            )
        return suffixes

    def endings(self, stage: Step) -> DataFrame:
        """Return a single-row suffix for each row of ``stage`` that can end a match."""
        return (
            self._fitting(stage)
            .filter("_marks._ends")
            .select(
                *self.keys,
                self._taken(stage).alias("events"),
                F.col("_marks._time").alias("_last_time"),
                F.lit(True).alias("_tight"),
                F.col("_marks").alias("_head"),
            )
        )

    def fetch_events(self, matches_df: DataFrame) -> DataFrame:
        """Replace the rank spans of complete matches with the events they cover."""
        # Materialize so that match IDs stay stable across task retries.
        matches_df = materialize(
            matches_df.withColumn("_match", F.monotonically_increasing_id())
        )
        first_rank = F.col("_span.first")
        last_rank = F.col("_span.last")
        spans_df = (
            matches_df.select(
                *self.keys, "_match", F.posexplode("events").alias("_place", "_span")
            )
            .withColumn("_stage", F.col("_span.stage"))
            .withColumn("_block", F.explode(_block_range(first_rank, last_rank)))
        )
        ranked_df = union_all(
            self._fitting(stage).select(
                *self.keys,
                F.lit(stage.name).alias("_stage"),
                self._rank(stage, "_marks").alias("_rank"),
                self._event(stage).alias("_event"),
            )
            for stage in self.pattern.stages
        ).withColumn("_block", floor_div(F.col("_rank"), RANKS_PER_BLOCK))
        sorted_events = F.sort_array(
            F.collect_list(F.struct("_place", "_rank", "_event"))
        )
        return (
            join_on_keys(spans_df, ranked_df, [*self.keys, "_stage", "_block"])
            .filter(F.col("_rank").between(first_rank, last_rank))
            .groupBy(*self.keys, "_match")
            .agg(sorted_events["_event"].alias("events"))
            .drop("_match")
        )

    def _prepend_repeats(
        self, step: Step, suffixes: list[_MatchSuffixes | None]
    ) -> list[_MatchSuffixes | None]:
        if step.group is None and step.most is None:
            return [self._prepend_run(step, suffixes)] if suffixes else []
        results: list[_MatchSuffixes | None] = []
        for count in itertools.count(1):
            if step.group is not None:
                extended = self.prepend_steps(step.group.steps, suffixes)
            else:
                extended = _merge_suffixes(
                    [self._prepend_row(step, suffix, count > 1) for suffix in suffixes]
                )
            if step.most is None or count % MAX_JOINS_IN_ONE_PLAN == 0:
                extended = [
                    suffix._replace(rows=materialize(suffix.rows))
                    for suffix in extended
                ]
                extended = [suffix for suffix in extended if not suffix.rows.isEmpty()]
            if count >= step.least:
                greedy_filter = (
                    F.col("_tight")
                    if step.greedy and count != step.most
                    else F.lit(True)
                )
                results += [
                    _MatchSuffixes(
                        suffix.rows.filter(greedy_filter), suffix.stage, step.link
                    )
                    for suffix in extended
                ]
            if count == step.most or not extended:
                break
            suffixes = [suffix._replace(link=step.repeat_link) for suffix in extended]
        return results

    def _prepend_run(
        self, stage: Step, suffixes: list[_MatchSuffixes | None]
    ) -> _MatchSuffixes:
        """Prepend an unbounded repetition of ``stage`` at every valid length.

        End rows are joined to start rows in the same run by time bucket, or by small rank blocks
        if there is no time bound. Each repetition is stored as one fixed-size span, however many
        rows it covers.
        """
        ends_df = union_all(
            self._prepend_row(stage, suffix, False).rows for suffix in suffixes
        )
        ends_df = materialize(ends_df.filter(F.col("_tight") | F.lit(not stage.greedy)))
        markers = F.col("_marks")
        head = F.col("_head")
        limit = self.pattern.limit
        boundary_field = _marker_name("before_run", self.pattern, stage)
        first_rank = self._rank(stage, "_marks")
        last_rank = self._rank(stage, "_head")
        min_start = head[boundary_field] + 1
        max_start = last_rank - stage.least + 1
        if limit is None:
            start_key = floor_div(first_rank, RANKS_PER_BLOCK)
            end_keys = _block_range(min_start, max_start)
        else:
            start_key = floor_div(markers["_time"], limit)
            end_bucket = floor_div(head["_time"], limit)
            end_keys = F.array(end_bucket - 1, end_bucket)
        ends_df = ends_df.filter(min_start <= max_start).withColumn(
            "_run", head[boundary_field]
        )
        spans_df = join_on_keys(
            self._fitting(stage).withColumns(
                {"_run": markers[boundary_field], "_meet": start_key}
            ),
            ends_df.withColumn("_meet", F.explode(end_keys)),
            [*self.keys, "_run", "_meet"],
        ).filter(
            (first_rank <= max_start) & self._in_time(markers, F.col("_last_time"))
        )
        spans_after_run = F.slice("events", 2, F.size("events"))
        extended_df = spans_df.select(
            *self.keys,
            F.concat(self._span(stage, first_rank, last_rank), spans_after_run).alias(
                "events"
            ),
            "_last_time",
            "_tight",
            markers.alias("_head"),
        )
        return _MatchSuffixes(extended_df, stage, stage.link)

    def _in_time(self, first_markers: Column, last_time: Column) -> Column:
        limit = self.pattern.limit
        return (
            F.lit(True) if limit is None else last_time - first_markers["_time"] < limit
        )

    def _prepend_row(
        self, stage: Step, suffix: _MatchSuffixes | None, is_repeat: bool
    ) -> _MatchSuffixes:
        if suffix is None:
            return _MatchSuffixes(self.endings(stage), stage, Contiguity.NEXT)
        markers, head = F.col("_marks"), F.col("_head")
        predecessor_key, suffix_keys = self._meeting_points(suffix)
        pairs_df = join_on_keys(
            self._fitting(stage).withColumn("_meet", predecessor_key),
            suffix.rows.withColumn("_meet", F.explode(suffix_keys)),
            [*self.keys, "_meet"],
        ).filter(
            (markers["_position"] < head["_position"])
            & self._in_time(markers, F.col("_last_time"))
        )
        if is_repeat and stage.stop is not None:
            stop_count_field = _marker_name("stops", self.pattern, stage)
            pairs_df = pairs_df.filter(
                markers[stop_count_field] == head[stop_count_field]
            )
        # A repetition is maximal (``_tight``) if no row after its last one, up to and including
        # the next row in the match, also matches the stage.
        rank_field = _marker_name("rank", self.pattern, stage)
        is_maximal = (
            F.col("_tight") if is_repeat else markers[rank_field] == head[rank_field]
        )
        extended_df = pairs_df.select(
            *self.keys,
            F.concat(self._taken(stage), "events").alias("events"),
            "_last_time",
            is_maximal.alias("_tight"),
            markers.alias("_head"),
        )
        return _MatchSuffixes(extended_df, stage, Contiguity.NEXT)

    def _meeting_points(self, suffix: _MatchSuffixes) -> tuple[Column, Column]:
        """Return the predecessor's join key and the suffix's array of candidate join keys."""
        markers, head = F.col("_marks"), F.col("_head")
        if suffix.link is Contiguity.NEXT:
            return markers["_position"] + 1, F.array(head["_position"])
        if suffix.link is Contiguity.ANY_LATER:
            limit = self.pattern.limit
            first_bucket = floor_div(F.col("_last_time") - limit + 1, limit)
            buckets = F.sequence(first_bucket, floor_div(head["_time"], limit))
            return floor_div(markers["_time"], limit), buckets
        # Any number of rows can share the same first matching successor. To avoid join skew,
        # replicate the successor to every slice back to that of the previous matching row.
        rank_field = _marker_name("rank", self.pattern, suffix.stage)
        first_slice = F.coalesce(
            head[_marker_name("last_home", self.pattern, suffix.stage)], head["_origin"]
        )
        base_key = head[rank_field] * MAX_SLICES
        predecessor_key = (markers[rank_field] + 1) * MAX_SLICES + markers["_home"]
        return predecessor_key, F.sequence(
            base_key + first_slice, base_key + head["_home"]
        )

    def _fitting(self, stage: Step) -> DataFrame:
        return self.numbered.filter(
            F.col("_marks")[_marker_name("fits", self.pattern, stage)]
        )

    def _rank(self, stage: Step, markers_col: str) -> Column:
        return F.col(markers_col)[_marker_name("rank", self.pattern, stage)]

    def _taken(self, stage: Step) -> Column:
        """Return the one-element array that a row contributes to a suffix's ``events``."""
        rank = self._rank(stage, "_marks")
        return (
            self._span(stage, rank, rank)
            if self.by_spans
            else F.array(self._event(stage))
        )

    @staticmethod
    def _span(stage: Step, first_rank: Column, last_rank: Column) -> Column:
        stage_name = F.lit(stage.name).alias("stage")
        return F.array(
            F.struct(stage_name, first_rank.alias("first"), last_rank.alias("last"))
        )

    @staticmethod
    def _event(stage: Step) -> Column:
        return F.struct(F.lit(stage.name).alias("stage"), "_event.*")


def _merge_suffixes(
    suffixes: list[_MatchSuffixes | None],
) -> list[_MatchSuffixes | None]:
    """Union suffixes with the same stage and contiguity so that they are joined only once."""
    grouped_dfs: dict[tuple[Step, Contiguity], list[DataFrame]] = {}
    for suffix in filter(None, suffixes):
        grouped_dfs.setdefault((suffix.stage, suffix.link), []).append(suffix.rows)
    merged = [
        _MatchSuffixes(union_all(dfs), stage, link)
        for (stage, link), dfs in grouped_dfs.items()
    ]
    return merged if all(suffixes) else [*merged, None]
