"""Event pattern matching queries over sensor readings.

Unless stated otherwise, readings from all sensors form one sequence ordered by event time, so a
reading from another sensor breaks strict contiguity. A denotes a ``sensor_1`` reading and B a
``sensor_2`` reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs.sensor_windows import watch_pattern
from tidewatch.patterns import EVENTS, Pattern, find_matches, pair_columns, stage_events
from tidewatch.patterns.runs import (
    find_run_spans,
    count_runs_by_start,
    summarize_runs_until,
)
from tidewatch.queries.sql_parts import stamped
from tidewatch.sources.readings import (
    EVENT_ORDER,
    READING_COLUMNS,
    SENSOR_KEY,
    events,
    read_readings,
)
from tidewatch.streaming.replay import replay_in_order

# Readings after 2025-03-05 00:00 UTC are considered recent.
RECENT_AFTER = 1_741_132_800

_EVENTS = "(FROM sensor_readings WHERE ts IS NOT NULL)"
_EVENT_ORDER_WINDOW = "WINDOW w AS (ORDER BY ts, seq)"
_SELECT_WITH_NEXT = """
    SELECT seq AS first_seq, lead(seq) OVER w AS second_seq, ts AS first_ts,
           lead(ts) OVER w AS second_ts"""
# Each A event, with the two preceding A events and the reading immediately after it.
_TRAILING_A_EVENTS = f"""
    SELECT lag(seq, 2) OVER w AS third_last, lag(seq) OVER w AS second_last, seq AS last, follower
    FROM (SELECT *, lead(e) OVER w AS follower FROM {_EVENTS} e {_EVENT_ORDER_WINDOW})
    WHERE id = 'sensor_1' {_EVENT_ORDER_WINDOW}"""

SINGLE_STAGE_SQL = (
    f"SELECT 'start' AS stage, seq, id, ts, vc FROM {_EVENTS} WHERE id = 'sensor_1'"
)


def pattern_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each A event with its stage name."""
    pattern = Pattern.begin("start", _is_sensor_1())
    return stage_events(
        _find_reading_matches(spark, data_dir, pattern, READING_COLUMNS)
    ).drop("pos")


HIGH_OR_RECENT_SQL = f"""
    SELECT seq, id, ts, vc FROM {_EVENTS}
    WHERE id = 'sensor_1' AND vc > 30 OR ts > {RECENT_AFTER}"""


def pattern_and_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match A events with a level above 30, and recent readings from any sensor."""
    pattern = Pattern.begin(
        "start", (_is_sensor_1() & (F.col("vc") > 30)) | (F.col("ts") > RECENT_AFTER)
    )
    return stage_events(
        _find_reading_matches(spark, data_dir, pattern, READING_COLUMNS)
    ).select(*READING_COLUMNS)


SUCCESSIVE_PAIRS_SQL = f"""
    {_SELECT_WITH_NEXT} FROM {_EVENTS} WHERE id = 'sensor_1' {_EVENT_ORDER_WINDOW} QUALIFY second_seq IS NOT NULL"""


def pattern_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each A event with the next one, skipping other readings (relaxed contiguity)."""
    return _select_pairs(
        _find_reading_matches(
            spark,
            data_dir,
            Pattern.begin("start", _is_sensor_1()).times(2),
            EVENT_ORDER,
        )
    )


ADJACENT_PAIRS_SQL = f"""
    {_SELECT_WITH_NEXT} FROM {_EVENTS} {_EVENT_ORDER_WINDOW} QUALIFY id = 'sensor_1' AND lead(id) OVER w = id"""


def pattern_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two A events with no reading between them (strict contiguity)."""
    pattern = Pattern.begin("start", _is_sensor_1()).times(2).consecutive()
    return _select_pairs(_find_reading_matches(spark, data_dir, pattern, EVENT_ORDER))


SENSOR_TRANSITIONS_SQL = f"""
    {_SELECT_WITH_NEXT} FROM {_EVENTS} {_EVENT_ORDER_WINDOW}
    QUALIFY id = 'sensor_1' AND lead(id) OVER w = 'sensor_2'"""


def pattern_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match an A event immediately followed by a B event."""
    pattern = Pattern.begin("start", _is_sensor_1()).next("next", _is_sensor_2())
    return _select_pairs(_find_reading_matches(spark, data_dir, pattern, EVENT_ORDER))


FIRST_FOLLOWERS_SQL = f"""
    WITH placed AS (SELECT *, row_number() OVER w AS place FROM {_EVENTS} {_EVENT_ORDER_WINDOW})
    SELECT a.seq AS first_seq, b.seq AS second_seq, a.ts AS first_ts, b.ts AS second_ts
    FROM (FROM placed WHERE id = 'sensor_1') a
    ASOF JOIN (FROM placed WHERE id = 'sensor_2') b ON a.place < b.place"""


def pattern_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each A event with the first B event after it."""
    pattern = Pattern.begin("start", _is_sensor_1()).followed_by("next", _is_sensor_2())
    return _select_pairs(_find_reading_matches(spark, data_dir, pattern, EVENT_ORDER))


CLOSED_REPETITIONS_SQL = f"""
    SELECT third_last AS a1_seq, second_last AS a2_seq, last AS a3_seq, follower.seq AS closing_seq
    FROM ({_TRAILING_A_EVENTS}) WHERE follower.vc = 30 AND third_last IS NOT NULL
    UNION ALL
    SELECT second_last, last, NULL, follower.seq
    FROM ({_TRAILING_A_EVENTS}) WHERE follower.vc = 30 AND second_last IS NOT NULL"""


def pattern_times_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two or three successive A events immediately followed by a reading at level 30."""
    return _find_closed_repetitions(
        spark, data_dir, Pattern.begin("start", _is_sensor_1()).times(2, 3)
    )


GREEDY_REPETITIONS_SQL = (
    f"{CLOSED_REPETITIONS_SQL} AND follower.id IS DISTINCT FROM 'sensor_1'"
)


def pattern_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``pattern_times_range`` greedily: an A can end a match only after three repetitions."""
    return _find_closed_repetitions(
        spark, data_dir, Pattern.begin("start", _is_sensor_1()).times(2, 3).greedy()
    )


OPTIONAL_PREFIXES_SQL = f"""
    SELECT follower.seq AS b_seq, 2 AS n_a, second_last AS a1_seq, last AS a2_seq
    FROM ({_TRAILING_A_EVENTS}) WHERE follower.id = 'sensor_2' AND second_last IS NOT NULL
    UNION ALL
    SELECT seq, 0, NULL, NULL FROM {_EVENTS} WHERE id = 'sensor_2'"""


def pattern_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each B event alone, and again with any pair of A events it immediately follows."""
    pattern = (
        Pattern.begin("start", _is_sensor_1())
        .times(2)
        .optional()
        .next("next", _is_sensor_2())
    )
    return _find_reading_matches(spark, data_dir, pattern).select(
        *_seq_columns("next", "b_seq"),
        F.size("start").alias("n_a"),
        *_seq_columns("start", "a1_seq", "a2_seq"),
    )


REPEATED_GROUPS_SQL = f"""
    SELECT seq AS a1_seq, lead(seq) OVER w AS b1_seq, lead(seq, 2) OVER w AS a2_seq,
           lead(seq, 3) OVER w AS b2_seq
    FROM {_EVENTS} {_EVENT_ORDER_WINDOW}
    QUALIFY id = 'sensor_1' AND lead(vc) OVER w > 10
            AND lead(id, 2) OVER w = 'sensor_1' AND lead(vc, 3) OVER w > 10"""


def pattern_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two consecutive occurrences of an A event immediately followed by a level above 10."""
    group = Pattern.begin("start", _is_sensor_1()).next("next", F.col("vc") > 10)
    matches = _find_reading_matches(
        spark, data_dir, Pattern.begin(group).times(2).consecutive()
    )
    return matches.select(*_seq_columns(EVENTS, "a1_seq", "b1_seq", "a2_seq", "b2_seq"))


RUNS_BY_START_SQL = f"""
    WITH ranked AS (
        SELECT seq, ts, row_number() OVER w AS place, count(*) OVER () AS size
        FROM {_EVENTS} WHERE id = 'sensor_1' {_EVENT_ORDER_WINDOW})
    SELECT a.seq AS first_seq, a.ts AS first_ts, size - a.place AS n_matches,
           b.place - a.place AS n_within, CASE WHEN n_within > 0 THEN b.seq END AS within_last_seq
    FROM ranked a
    ASOF JOIN (SELECT ts, max(place) AS place, max(seq) AS seq FROM ranked GROUP BY ts) b
    ON a.ts + 3 > b.ts
    WHERE a.place < size"""


def pattern_times_or_more(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs of two or more A events per start event, in total and within three seconds."""
    sensor_1_events = (
        events(read_readings(spark, data_dir))
        .filter(_is_sensor_1())
        .select(*EVENT_ORDER)
    )
    return count_runs_by_start(
        sensor_1_events, [], EVENT_ORDER, least=2, limit=3
    ).selectExpr(
        "seq AS first_seq",
        "ts AS first_ts",
        "n_matches",
        "n_within",
        "last_within.seq AS within_last_seq",
    )


_A_EVENTS_BETWEEN_STOPS = f"""
    SELECT seq, ts, stops, row_number() OVER w AS place
    FROM (SELECT *, count(*) FILTER (vc >= 40) OVER w AS stops FROM {_EVENTS} {_EVENT_ORDER_WINDOW})
    WHERE id = 'sensor_1' AND (vc IS NULL OR vc < 40) {_EVENT_ORDER_WINDOW}"""

UNINTERRUPTED_RUNS_SQL = f"""
    WITH ranked AS ({_A_EVENTS_BETWEEN_STOPS})
    SELECT a.seq AS first_seq, b.seq AS last_seq, b.place - a.place + 1 AS n
    FROM ranked a JOIN ranked b ON a.stops = b.stops AND a.place < b.place"""


def pattern_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every run of two or more A events not interrupted by a level of 40 or more."""
    readings = events(read_readings(spark, data_dir))
    spans = find_run_spans(
        readings, [], EVENT_ORDER, _is_sensor_1(), stop=F.col("vc") >= 40, least=2
    )
    return spans.selectExpr("first.seq AS first_seq", "last.seq AS last_seq", "n")


UNINTERRUPTED_RUNS_BY_START_SQL = f"""
    SELECT seq AS first_seq, ts AS first_ts, max(place) OVER run - place AS n_matches,
           arg_max(seq, place) OVER run AS last_seq, max(ts) OVER run AS last_ts
    FROM ({_A_EVENTS_BETWEEN_STOPS}) WINDOW run AS (PARTITION BY stops) QUALIFY n_matches > 0"""


def pattern_until_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``pattern_until`` matches per start event and report where the longest one ends."""
    readings = events(read_readings(spark, data_dir))
    run_summaries = summarize_runs_until(
        readings, [], EVENT_ORDER, _is_sensor_1(), stop=F.col("vc") >= 40, least=2
    )
    return run_summaries.select(
        "first.seq", "first.ts", "n_matches", "last.seq", "last.ts"
    ).toDF("first_seq", "first_ts", "n_matches", "last_seq", "last_ts")


LEVEL_CROSSINGS_SQL = f"""
    SELECT match_seq, pos, CASE pos WHEN 2 THEN 'next' ELSE 'start' END AS stage,
           r.seq, r.id, r.ts, r.vc
    FROM (
        SELECT a.seq AS match_seq, unnest([0, 1, 2]) AS pos, unnest([a, b, c]) AS r
        FROM (
            SELECT e AS a, lead(e) OVER w AS b, lead(e, 2) OVER w AS c
            FROM {_EVENTS} e WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
        WHERE a.vc <= 30 AND b.vc <= 30 AND c.vc > 30 AND c.ts - a.ts < 3)"""


def pattern_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threshold crossings per sensor, returning one row per matched event.

    A crossing is two consecutive levels of at most 30, then one above 30, within three seconds.
    """
    normal_levels = Pattern.begin("start", F.col("vc") <= 30).times(2).consecutive()
    crossing = normal_levels.next("next", F.col("vc") > 30).within(3)
    matches = find_matches(
        _read_events_with_id(spark, data_dir), crossing, SENSOR_KEY, EVENT_ORDER
    )
    return stage_events(matches, *_seq_columns(EVENTS, "match_seq"))


TIME_BOUNDED_PAIRS_SQL = f"""
    {_SELECT_WITH_NEXT} FROM ({stamped("ts IS NOT NULL")}) WHERE newest IS NULL OR ts >= newest - 2
    {_EVENT_ORDER_WINDOW} QUALIFY id = 'sensor_1' AND lead(id) OVER w = id AND second_ts - first_ts < 3"""


def pattern_within_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream adjacent A pairs less than three seconds apart, with a two-second watermark delay."""
    pattern = (
        Pattern.begin("start", _is_sensor_1()).next("next", _is_sensor_1()).within(3)
    )
    job = replay_in_order(
        watch_pattern, read_readings(spark, data_dir), pattern=pattern, delay=2
    )
    return _select_pairs(job.read("matches"))


def flood_onset() -> Pattern:
    """Build a pattern for a normal level that optionally oscillates around 30, then exceeds 35.

    This example of a user-defined pattern uses every kind of building block.
    """
    level = F.col("vc")
    oscillation = Pattern.begin("over", level > 30).next("under", level <= 30)
    return (
        Pattern.begin("calm", level <= 30)
        .times(2)
        .consecutive()
        .next(oscillation)
        .times(1, 2)
        .consecutive()
        .optional()
        .next("rising", level.between(31, 35))
        .times(1, 3)
        .greedy()
        .followed_by("flood", level > 35)
        .within(20)
    )


def pattern_user_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``flood_onset`` matches for each sensor."""
    readings = _read_events_with_id(spark, data_dir)
    return _flatten_matches(
        find_matches(
            readings, flood_onset(), SENSOR_KEY, EVENT_ORDER, columns=EVENT_ORDER
        )
    )


def pattern_user_composed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``pattern_user_composed`` as a streaming query with a two-second watermark delay."""
    readings = read_readings(spark, data_dir)
    job = replay_in_order(
        watch_pattern, readings, pattern=flood_onset(), keys=SENSOR_KEY, delay=2
    )
    return _flatten_matches(job.read("matches").filter(F.col("id").isNotNull()))


def high_level_pattern() -> Pattern:
    """Build a pattern for two or more levels above 30 between normal ones, with no time limit."""
    is_normal = F.col("vc") <= 30
    return (
        Pattern.begin("before", is_normal)
        .next("raised", ~is_normal)
        .times_or_more(2)
        .until(is_normal)
        .next("after", is_normal)
    )


def pattern_open_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``high_level_pattern`` matches for each sensor, with no limit on match length."""
    readings = _read_events_with_id(spark, data_dir)
    return _flatten_matches(
        find_matches(
            readings, high_level_pattern(), SENSOR_KEY, EVENT_ORDER, columns=EVENT_ORDER
        )
    )


def _is_sensor_1() -> Column:
    return F.col("id") == "sensor_1"


def _is_sensor_2() -> Column:
    return F.col("id") == "sensor_2"


def _read_events_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(read_readings(spark, data_dir)).filter(F.col("id").isNotNull())


def _find_reading_matches(
    spark: SparkSession,
    data_dir: str,
    pattern: Pattern,
    columns: Sequence[str] = ("seq",),
) -> DataFrame:
    readings = events(read_readings(spark, data_dir))
    return find_matches(readings, pattern, [], EVENT_ORDER, columns=columns)


def _seq_columns(stage: str, *names: str) -> list[Column]:
    return [F.get(stage, index)["seq"].alias(name) for index, name in enumerate(names)]


def _select_pairs(matches: DataFrame) -> DataFrame:
    return matches.select(*pair_columns("seq"), *pair_columns("ts"))


def _find_closed_repetitions(
    spark: SparkSession, data_dir: str, repetition: Pattern
) -> DataFrame:
    matches = _find_reading_matches(
        spark, data_dir, repetition.next("next", F.col("vc") == 30)
    )
    repetition_columns = _seq_columns("start", "a1_seq", "a2_seq", "a3_seq")
    return matches.select(*repetition_columns, *_seq_columns("next", "closing_seq"))


def _flatten_matches(matches: DataFrame) -> DataFrame:
    """Return one flat row per match, with its readings listed in ``path`` as ``stage:seq``."""
    steps = F.transform(
        EVENTS, lambda event: F.concat_ws(":", event["stage"], event["seq"])
    )
    return matches.select(
        "id",
        F.element_at(EVENTS, 1)["ts"].alias("first_ts"),
        F.element_at(EVENTS, -1)["ts"].alias("last_ts"),
        F.size(EVENTS).alias("n_events"),
        F.array_join(steps, " ").alias("path"),
    )
