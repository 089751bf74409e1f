"""Match a pattern against a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.patterns.adjacent import match_adjacent, expand_stage_sequences
from tidewatch.patterns.linked import match_linked
from tidewatch.patterns.pattern import Contiguity, Pattern

EVENTS = "events"


def find_matches(
    df: DataFrame,
    pattern: Pattern,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    columns: Sequence[str] | None = None,
    ending: Column | None = None,
) -> DataFrame:
    """Return one row per match, including overlapping matches.

    Each key's rows are sorted by ``order_cols``, which must start with the integer event time and
    be unique within the key. If ``keys`` is empty, all rows form one sequence. Each match has the
    keys, ``events`` (its rows in order, as structs of ``stage`` and ``columns``), and one such
    array per stage name. ``ending`` keeps only matches whose last row satisfies that condition.
    """
    stage_names = [stage.name for stage in pattern.stages]
    if {*stage_names} & {*keys, EVENTS}:
        raise ValueError(f"stage names must differ from the keys and from {EVENTS!r}")
    columns = df.columns if columns is None else columns
    ending = F.lit(True) if ending is None else ending

    df, pattern = optimize_search(df, pattern)
    sequences = expand_stage_sequences(pattern)
    if sequences:
        matches_df = match_adjacent(
            df, pattern, sequences, keys, order_cols, columns, ending
        )
    else:
        matches_df = match_linked(df, pattern, keys, order_cols, columns, ending)
    return matches_df.withColumns({name: _stage_events(name) for name in stage_names})


def optimize_search(df: DataFrame, pattern: Pattern) -> tuple[DataFrame, Pattern]:
    """Return an equivalent search, filtering out rows that a single-stage pattern would skip."""
    first_step = pattern.steps[0]
    if (
        [first_step] == pattern.stages
        and first_step.stop is None
        and Contiguity.NEXT not in pattern.links
    ):
        return df.filter(first_step.condition), pattern.consecutive()
    return df, pattern


def pair_columns(column: str, label: str | None = None) -> list[Column]:
    """Extract ``column`` from a two-row match as ``first_<label>`` and ``second_<label>``."""
    return [
        F.get(EVENTS, index)[column].alias(f"{prefix}_{label or column}")
        for index, prefix in enumerate(("first", "second"))
    ]


def stage_events(matches_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode to one row per event: ``passthrough_cols``, index ``pos``, ``stage`` and its columns."""
    exploded_df = matches_df.select(
        *passthrough_cols, F.posexplode(EVENTS).alias("pos", "_event")
    )
    return exploded_df.select("*", "_event.*").drop("_event")


def _stage_events(stage: str) -> Column:
    return F.filter(EVENTS, lambda event: event["stage"] == stage)
