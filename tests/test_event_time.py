from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import models
from tests.helpers import to_multiset, make_df, random_readings
from tidewatch.operators.sessions import count_sessions, with_session_end
from tidewatch.operators.timers import (
    compute_event_time_timers,
    find_rising_level_timers,
)
from tidewatch.operators.watermarks import WatermarkedRows
from tidewatch.operators.windows import (
    TimeWindows,
    aggregate_windows,
    compute_count_firings,
)

ROWS = random_readings(seed=2, count=400, disorder=14)


def make_single_sensor_input(spark, event_times, delay):
    rows = [(seq, "a", ts, 0) for seq, ts in enumerate(event_times)]
    return WatermarkedRows(make_df(spark, rows), "ts", delay)


@pytest.mark.parametrize(
    ("size", "slide", "delay"), [(5, 5, 0), (6, 3, 3), (3, 2, 1), (2, 5, 2)]
)
def test_window_counts(spark, size, slide, delay):
    watermarked = WatermarkedRows(make_df(spark, ROWS), "ts", delay)
    counts_df = aggregate_windows(
        watermarked, ["id"], TimeWindows(size, slide), F.count("*")
    )
    assert to_multiset(counts_df) == to_multiset(
        models.window_counts(ROWS, size, slide, delay)
    )


def test_late_row_filter_matches_reference_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("tidewatch.operators.watermarks.MAX_BROADCAST_INSTANTS", 10)
    on_time_df = WatermarkedRows(make_df(spark, ROWS), "ts", 2).without_late()
    assert to_multiset(on_time_df) == to_multiset(models.without_late(ROWS, 2))


def test_window_refires_until_allowed_lateness_expires(spark):
    firings_df = compute_count_firings(
        make_single_sensor_input(spark, [1, 7, 2, 8, 3, 11, 4], 3),
        ["id"],
        TimeWindows(5),
        3,
    )
    assert to_multiset(
        firings_df.filter("window_start = 0"), "n", "kind", "late_seq"
    ) == to_multiset([(2, "on_time", None), (3, "late", 4)])


def test_windows_reject_zero_slide():
    with pytest.raises(ValueError, match="positive"):
        TimeWindows(5, 0)


def test_event_timers_fire_when_watermark_passes_or_immediately_if_overdue(spark):
    timers_df = compute_event_time_timers(
        make_single_sensor_input(spark, [1, 1, 9, 10, 0], 3), ["id"], wait=5
    )
    assert to_multiset(timers_df, "due", "seq", "fired_seq") == to_multiset(
        [(6, 0, 3), (14, 2, None), (15, 3, None), (5, 4, 4)]
    )


def test_rows_exactly_one_gap_apart_share_a_session(spark):
    df = make_single_sensor_input(spark, [1, 2, 4, 5, 8], 0).rows
    assert to_multiset(with_session_end(df, ["id"], ["ts"], 2), "session_end") == {
        (7,): 4,
        (10,): 1,
    }


@pytest.mark.parametrize(
    ("gap", "delay", "fold_limit"), [(3, 3, 512), (4, 0, 2), (1, 1, 512)]
)
def test_sessions(spark, gap, delay, fold_limit):
    watermarked = WatermarkedRows(make_df(spark, ROWS), "ts", delay)
    sessions_df = count_sessions(watermarked, ["id"], gap, fold_limit=fold_limit)
    assert to_multiset(sessions_df) == to_multiset(models.sessions(ROWS, gap, delay))


@pytest.mark.parametrize(("era_bits", "gap", "delay"), [(1, 3, 1), (4, 2, 5)])
def test_sessions_continue_across_time_buckets_and_batches(
    spark, monkeypatch, era_bits, gap, delay
):
    monkeypatch.setattr("tidewatch.operators.sessions.ERA_BITS", era_bits)
    first_batch = sorted(ROWS)[:200]
    second_batch = sorted(ROWS)[200:]
    watermark = max(ts for _, _, ts, _ in first_batch) - delay
    previous_df = count_sessions(
        WatermarkedRows(make_df(spark, first_batch), "ts", delay), ["id"], gap
    )
    is_open = F.col("session_end") > watermark
    resumed = WatermarkedRows(
        make_df(spark, second_batch), "ts", delay, start=watermark
    )
    sessions_df = count_sessions(
        resumed, ["id"], gap, still_open=previous_df.filter(is_open)
    )
    assert to_multiset(previous_df.filter(~is_open).union(sessions_df)) == to_multiset(
        models.sessions(ROWS, gap, delay)
    )


def test_successive_late_rows_extend_session_backwards(spark):
    event_times = [100, 103, 106, 80, *range(97, 60, -3), 40, 80]
    sessions_df = count_sessions(
        make_single_sensor_input(spark, event_times, 3), ["id"], 3, fold_limit=4
    )
    assert to_multiset(sessions_df) == to_multiset(
        [("a", 61, 109, len(event_times) - 2)]
    )


@pytest.mark.parametrize("fold_limit", [512, 3])
def test_rising_level_timers(spark, fold_limit):
    rng = random.Random(3)
    rows = [
        (*row[:3], row[0] if rng.random() < 0.9 else 0)
        for row in random_readings(3, 300, 0)
    ]
    readings_df = make_df(spark, rows).withColumn("clock", F.timestamp_seconds("ts"))
    timers_df = find_rising_level_timers(
        readings_df, ["id"], ["clock", "seq"], "vc", 5, fold_limit=fold_limit
    )
    alarms_df = timers_df.select("id", "seq", F.unix_seconds("due"))
    assert to_multiset(alarms_df) == to_multiset(models.rising_alarms(rows, 5))
