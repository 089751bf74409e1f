"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Unlike ``session_window``, these operators never force a whole key or session into a single task.
Rows exactly one gap apart share a session, which ends one gap after its last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import LONG_MIN
from tidewatch.operators.chains import (
    ANCHOR_COL,
    MAX_FOLDED_ROWS,
    NEXT,
    first_at_or_after,
    select_greedily,
)
from tidewatch.operators.joins import join_on_keys
from tidewatch.operators.routing import union_all
from tidewatch.operators.running import cumulative_min, running
from tidewatch.operators.watermarks import WATERMARK, WatermarkedRows, watermark_reached
from tidewatch.plans.scratch import materialize
from tidewatch.plans.slicing import SLICE_COL

SESSION_START = "session_start"
SESSION_END = "session_end"
# Each key's timeline is split into buckets (eras) of width 2 ** ERA_BITS, sessionized separately.
ERA_BITS = 14


def with_session_end(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: int,
    lower_bound: Column | None = None,
) -> DataFrame:
    """Add ``session_end``, which also identifies the session. ``order[0]`` must be the event time.

    ``lower_bound`` is the earliest event time that a row merges into its own session. It defaults
    to one gap before the row; pre-aggregated rows need an earlier bound.
    """
    event_time = F.col(order[0])
    lower_bound = event_time - gap if lower_bound is None else lower_bound
    is_last = ~F.coalesce(F.col("_reached") <= event_time, F.lit(False))
    return running(
        df,
        keys,
        order,
        {"_reached": cumulative_min(lower_bound).before()},
        then={SESSION_END: cumulative_min(F.when(is_last, event_time + gap))},
        descending=True,
    ).drop("_reached")


def count_sessions(
    watermarked: WatermarkedRows,
    keys: Sequence[str],
    gap: int,
    *,
    still_open: DataFrame | None = None,
    fold_limit: int = MAX_FOLDED_ROWS,
) -> DataFrame:
    """Count rows per session with record-at-a-time streaming semantics.

    A session is finalized once the watermark reaches its end. A row is late if the watermark has
    already reached its event time plus ``gap``: it joins an overlapping open session, or is dropped
    if there is none. Late rows can move a session's start but never its end, so sessions are built
    from on-time rows and late rows are added afterwards. ``still_open`` holds result rows from
    earlier input that these rows may extend.
    """
    cells = materialize(_pre_aggregate_cells(watermarked, keys, gap))
    fragments = _cells_to_fragments(cells.filter("_timely"), keys, gap)
    if still_open is not None:
        fragments = fragments.unionByName(_open_sessions_to_fragments(still_open, keys))
    sessions = materialize(
        _merge_in_two_phases(fragments, keys, gap, watermarked.delay)
    )
    late_cells = materialize(
        _with_open_session(cells.filter(~F.col("_timely")), sessions, keys, gap)
    )

    session_keys = [*keys, SESSION_END]
    event_time = F.col("_time")
    start = F.col(SESSION_START)
    partial_counts = (
        sessions.withColumn("_time", start),
        late_cells.filter(event_time >= start),
        _attach_late_rows(
            late_cells.filter(event_time < start).drop(SESSION_START),
            session_keys,
            gap,
            fold_limit,
        ),
    )
    return (
        union_all(df.select(*session_keys, "_time", "n") for df in partial_counts)
        .groupBy(*session_keys)
        .agg(F.min(event_time).alias(SESSION_START), F.sum("n").alias("n"))
        .select(*keys, SESSION_START, SESSION_END, "n")
    )


def _pre_aggregate_cells(
    watermarked: WatermarkedRows, keys: Sequence[str], gap: int
) -> DataFrame:
    """Pre-aggregate each arrival slice into partial counts (cells).

    On-time rows are grouped by key and event time. Each late row gets its own cell.
    """
    time_col = watermarked.time
    arrival_col = watermarked.arrival
    late_arrival = F.when(
        watermark_reached(F.col(time_col) + gap), F.col(arrival_col)
    ).alias("_late")
    return (
        watermarked.stamped(keep_slice=True)
        .groupBy(
            SLICE_COL,
            *keys,
            F.col(time_col).cast("bigint").alias("_time"),
            late_arrival,
        )
        .agg(
            F.count("*").alias("n"),
            F.min(arrival_col).alias("_arrival"),
            F.min_by(WATERMARK, arrival_col).alias(WATERMARK),
        )
        .withColumn("_timely", F.col("_late").isNull())
        .drop(SLICE_COL, "_late")
    )


def _cells_to_fragments(
    on_time_cells: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Convert each cell into a session fragment.

    A fragment merges with earlier ones that end at or after its ``_reach``, i.e. those that overlap
    it and were still open. ``_heads`` holds the cells less than one gap from its start.
    """
    return on_time_cells.select(
        *keys,
        F.col("_time").alias(SESSION_START),
        (F.col("_time") + gap).alias(SESSION_END),
        "n",
        F.greatest("_time", F.col(WATERMARK) + 1).alias("_reach"),
        F.array(F.struct("_time", "_arrival")).alias("_heads"),
    )


def _open_sessions_to_fragments(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each open session into a single fragment that precedes all other arrivals."""
    start = F.col(SESSION_START)
    head = F.struct(start.alias("_time"), F.lit(LONG_MIN).alias("_arrival"))
    return sessions.select(
        *keys,
        start,
        SESSION_END,
        "n",
        start.alias("_reach"),
        F.array(head).alias("_heads"),
    )


def _merge_in_two_phases(
    fragments: DataFrame, keys: Sequence[str], gap: int, delay: int
) -> DataFrame:
    """Merge fragments within each time bucket, then merge those near bucket boundaries.

    The margin is ``gap + delay`` because on-time rows can fall that far inside a reopened session.
    """
    bucket = F.shiftright(SESSION_END, ERA_BITS)
    upper_bound = F.try_add(SESSION_END, F.lit(gap + delay))
    is_interior = F.shiftright("_reach", ERA_BITS) == F.shiftright(
        upper_bound, ERA_BITS
    )
    return _merge_fragments(
        _merge_fragments(fragments, keys, bucket, gap),
        keys,
        F.when(is_interior, bucket),
        gap,
    )


def _merge_fragments(
    fragments: DataFrame, keys: Sequence[str], bucket: Column, gap: int
) -> DataFrame:
    """Merge fragments that overlap according to ``_reach``, within each key and ``bucket``."""
    end = F.col(SESSION_END)
    window = Window.partitionBy(*keys, "_part").orderBy(end.desc())
    preceding_frame, cumulative_frame = (
        window.rowsBetween(Window.unboundedPreceding, offset) for offset in (-1, 0)
    )
    is_continued = F.min("_reach").over(preceding_frame) <= end
    heads = F.filter("_heads", lambda head: head["_time"] < F.col(SESSION_START) + gap)
    return (
        fragments.withColumn("_part", bucket)
        .withColumn("_final_end", F.when(is_continued, None).otherwise(end))
        .withColumn(SESSION_END, F.min("_final_end").over(cumulative_frame))
        .groupBy(*keys, "_part", SESSION_END)
        .agg(
            F.min(SESSION_START).alias(SESSION_START),
            F.sum("n").alias("n"),
            F.min("_reach").alias("_reach"),
            F.flatten(F.collect_list("_heads")).alias("_heads"),
        )
        .withColumn("_heads", heads)
        .drop("_part")
    )


def _with_open_session(
    late_cells: DataFrame, sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Join each late cell to the sessions whose time range contains the cell's watermark.

    The join key includes a time bucket several gaps wide. ``_touches`` is true if an entry in
    ``_heads`` at most one gap after the cell had already arrived.
    """
    event_time = F.col("_time")
    watermark = F.col(WATERMARK)
    start = F.col(SESSION_START)
    inclusive_end = F.col(SESSION_END) - 1

    def to_bucket(time: Column) -> Column:
        return F.shiftright(time, gap.bit_length() + 3)

    def overlaps_on_arrival(head: Column) -> Column:
        return (head["_arrival"] < F.col("_arrival")) & (
            head["_time"] <= event_time + gap
        )

    session_buckets = F.explode(F.sequence(to_bucket(start), to_bucket(inclusive_end)))
    sessions = sessions.drop("n").withColumn("_stretch", session_buckets)
    return (
        join_on_keys(
            late_cells.withColumn("_stretch", to_bucket(watermark)),
            sessions,
            [*keys, "_stretch"],
        )
        .filter(watermark.between(start, inclusive_end))
        .withColumn("_touches", F.exists("_heads", overlaps_on_arrival))
        .select(*keys, SESSION_START, SESSION_END, "_arrival", "_time", "n", "_touches")
    )


def _attach_late_rows(
    late_cells: DataFrame, session_keys: Sequence[str], gap: int, fold_limit: int
) -> DataFrame:
    """Return late rows that precede a session's on-time start but overlapped it on arrival.

    The first must be within one gap of an on-time row. Each one extends the session backwards,
    which can admit still older rows. The traversal starts at a sentinel root that represents the
    on-time rows; all roots of a session are identical.
    """
    root_values = {
        "_arrival": LONG_MIN,
        "_time": 0,
        "n": 0,
        "_touches": False,
        "_root": True,
    }
    roots = late_cells.withColumns(
        {name: F.lit(value) for name, value in root_values.items()}
    )

    def extends_start(anchor: Column, row: Column) -> Column:
        precedes_within_gap = (anchor["_time"] - row["_time"]).between(1, gap)
        return F.when(anchor["_root"], row["_touches"]).otherwise(precedes_within_gap)

    def find_successors(df: DataFrame) -> DataFrame:
        df = df.filter(~F.col("_root"))
        targets = df.select(
            *session_keys, "_time", "_arrival", F.col("_arrival").alias("_from")
        )
        probe_times = F.explode(F.sequence(F.col("_time") - gap, F.col("_time") - 1))
        probes = targets.withColumn("_time", probe_times)
        matches = first_at_or_after(
            probes, targets, [*session_keys, "_time"], ["_arrival"], "_from"
        )
        root_edges = df.filter("_touches").select(
            *session_keys, F.lit(LONG_MIN), F.struct("_arrival")
        )
        edges = matches.select(*session_keys, "_arrival", NEXT).union(root_edges)
        return edges.groupBy(*session_keys, "_arrival").agg(F.min(NEXT).alias(NEXT))

    candidates = late_cells.withColumn("_root", F.lit(False)).unionByName(roots)
    anchored = select_greedily(
        candidates,
        session_keys,
        ["_arrival"],
        extends_start,
        find_successors,
        fold_limit=fold_limit,
    )
    anchor = F.col(ANCHOR_COL)
    return anchored.filter(~anchor["_root"] & (F.col("_time") >= anchor["_time"]))
