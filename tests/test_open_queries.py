"""Validate queries with no SQL equivalent against brute-force results or their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import models
from tests.helpers import make_arrow_table, to_multiset, with_proc_time
from tidewatch.queries import (
    sensor_clock,
    sensor_io,
    sensor_levels,
    sensor_patterns,
    sensor_sql,
    sensor_windows,
    text,
    traffic,
)
from tidewatch.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def readings(duck):
    return duck.sql(
        "SELECT seq, id, ts, vc FROM sensor_readings ORDER BY seq"
    ).fetchall()


@pytest.fixture(scope="module")
def timed(readings):
    return [row for row in readings if row[1] is not None and row[2] is not None]


@pytest.mark.parametrize(
    "query", [sensor_windows.session_count, sensor_windows.session_count_stream]
)
def test_sessions(spark, data_dir, timed, query):
    assert to_multiset(query(spark, data_dir)) == to_multiset(
        models.sessions(timed, gap=3, delay=3)
    )


def test_periodic_watermark_counts_are_bounded_by_on_time_and_total_counts(
    spark, data_dir, timed
):
    rows = sensor_windows.sliding_count_live_stream(spark, data_dir).collect()
    on_time_counts, actual_counts, total_counts = (
        Counter({row[:3]: row[3] for row in counts})
        for counts in (
            models.window_counts(timed, 6, 3, delay=3),
            rows,
            models.window_counts(timed, 6, 3, delay=10**12),
        )
    )
    assert len(+actual_counts) == len(rows)
    assert on_time_counts <= actual_counts <= total_counts


@pytest.mark.parametrize("streaming", [False, True])
def test_composed_pattern(spark, data_dir, readings, streaming):
    def level_between(low, high):
        return lambda row: row[3] is not None and low <= row[3] <= high

    predicates = {
        "calm": level_between(-(2**31), 30),
        "over": level_between(31, 2**31),
        "under": level_between(-(2**31), 30),
        "rising": level_between(31, 35),
        "flood": level_between(36, 2**31),
    }
    events = [row for row in readings if row[2] is not None]
    accepted_events = models.without_late(events, delay=2) if streaming else events
    expected = [
        (sensor, " ".join(f"{stage}:{seq}" for stage, seq in match))
        for sensor, sensor_rows in models.group_by_sensor(accepted_events).items()
        for match in models.matches(
            sensor_rows, sensor_patterns.flood_onset(), predicates
        )
        if sensor is not None
    ]
    queries = (
        sensor_patterns.pattern_user_composed,
        sensor_patterns.pattern_user_composed_stream,
    )
    assert expected
    assert to_multiset(
        queries[streaming](spark, data_dir), "id", "path"
    ) == to_multiset(expected)


def test_unbounded_loop(spark, data_dir, readings):
    def is_normal_level(row):
        return row[3] is not None and row[3] <= 30

    predicates = dict.fromkeys(("before", "after", "stop"), is_normal_level)
    predicates["raised"] = lambda row: row[3] is not None and row[3] > 30
    events = [row for row in readings if None not in row[1:3]]
    expected = [
        (sensor, " ".join(f"{stage}:{seq}" for stage, seq in match))
        for sensor, sensor_rows in models.group_by_sensor(events).items()
        for match in models.matches(
            sensor_rows, sensor_patterns.high_level_pattern(), predicates
        )
    ]
    assert expected
    assert to_multiset(
        sensor_patterns.pattern_open_loop(spark, data_dir), "id", "path"
    ) == to_multiset(expected)


def test_unbounded_loop_matches_runs_of_any_length_or_duration(spark, tmp_path):
    rows = [
        (seq, "steady", seq, level) for seq, level in enumerate([10, *[40] * 3000, 10])
    ]
    rows += [(-4, "paused", 0, 10), (-3, "paused", 1, 40)]
    rows += [(-2, "paused", 86_400, 40), (-1, "paused", 86_401, 10)]
    table = make_arrow_table(with_proc_time(rows), TABLE_SCHEMAS["sensor_readings"])
    pq.write_table(table, tmp_path / "sensor_readings.parquet")
    raised_path = " ".join(f"raised:{seq}" for seq in range(1, 3001))
    assert to_multiset(sensor_patterns.pattern_open_loop(spark, str(tmp_path))) == {
        ("steady", 0, 3001, 3002, f"before:0 {raised_path} after:3001"): 1,
        ("paused", 0, 86_401, 4, "before:-4 raised:-3 raised:-2 after:-1"): 1,
    }


def test_sliced_window_matches_native_sql_on_registered_table(spark, data_dir):
    sliced_df = sensor_sql.sql_over_rows(spark, data_dir).drop("seq")
    native_df = spark.sql("""
        SELECT id, ts, vc, count(vc) OVER w, sum(vc) OVER w FROM sensor
        WINDOW w AS (PARTITION BY id ORDER BY t, line_no ROWS 1 PRECEDING)""")
    assert to_multiset(native_df) == to_multiset(sliced_df)


def test_approx_frequent_words(spark, duck, data_dir):
    exact_counts = dict(duck.sql(text.WORD_COUNTS_SQL).fetchall())
    total = sum(exact_counts.values())
    estimated_rows = text.approx_frequent_words(spark, data_dir).collect()

    frequent_words = {word for word, n in exact_counts.items() if n >= total / 1000}
    assert frequent_words <= {row.word for row in estimated_rows}
    for word, n, reported_total in estimated_rows:
        assert reported_total == total
        assert exact_counts[word] >= total / 2000 >= abs(n - exact_counts[word])


def test_approx_level_quantiles(spark, data_dir, readings):
    groups = models.group_by_sensor(
        [row for row in readings if None not in (row[1], row[3])]
    )
    rows = sensor_levels.approx_level_quantiles(spark, data_dir).collect()

    assert len(rows) == len(groups)
    for sensor, n, *estimates in rows:
        levels = sorted(row[3] for row in groups[sensor])
        assert n == len(levels)
        assert estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(levels, value) + 1, bisect_right(levels, value) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_unique_visitors(spark, duck, data_dir):
    exact_rows = duck.sql("""
        SELECT category_id, period, count(*), count(DISTINCT user_id)
        FROM (
            SELECT *, unnest([strftime(make_timestamp(ts * 1000000), '%Y-%m-%d'), 'all']) AS period
            FROM user_behavior
            WHERE behavior = 'pv' AND user_id + category_id IS NOT NULL AND ts >= 0)
        GROUP BY category_id, period""").fetchall()
    estimated_rows = traffic.approx_unique_visitors(spark, data_dir).collect()

    for actual, expected in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_partition_by_sensor_assigns_each_sensor_to_one_shard(
    spark, data_dir, readings
):
    sharded_rows = sensor_io.partition_by_sensor(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(readings)
    assert len({(row.id, row.shard) for row in sharded_rows}) == len(
        {row.id for row in sharded_rows}
    )
    assert {row.shard for row in sharded_rows} == {0, 1, 2, 3}


def test_shuffled_shards_are_balanced(spark, data_dir, readings):
    sharded_rows = sensor_io.shuffle_readings(spark, data_dir).collect()
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(readings)
    assert all(
        0.2 <= shard_sizes[shard] / len(sharded_rows) <= 0.3 for shard in range(4)
    )


def test_processing_time_timers_and_windows_fire_while_input_is_idle(
    spark, duck, data_dir, readings
):
    start_time = datetime.now()
    firings_df = sensor_clock.live_clock_timers_windows(spark, data_dir)
    end_time = datetime.now()

    keyed_rows = [row for row in readings if row[1] is not None]
    totals = dict(firings_df.groupBy("kind").sum("n").collect())
    assert totals["sensor_window"] == len(keyed_rows)
    assert totals["line_window"] == 2 * len(
        duck.sql("SELECT seq FROM text_lines").fetchall()
    )
    assert totals["rising_alarm"] > 0
    timers = firings_df.filter("kind = 'timer'").collect()
    assert {timer.key for timer in timers} == models.group_by_sensor(keyed_rows).keys()
    assert len({timer.due for timer in timers}) > 1
    earliest, latest = (
        firings_df.filter("kind != 'line_window'")
        .agg(F.min("due"), F.max("due"))
        .first()
    )
    assert start_time < earliest <= latest < end_time
    assert firings_df.filter(
        "kind = 'line_window' AND unix_seconds(due) % 50 != 0"
    ).isEmpty()
