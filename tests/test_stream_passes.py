"""Tests for the number of scans per micro-batch and for correct results on edge-case rows."""

from __future__ import annotations

from unittest.mock import Mock

from pyspark.sql import functions as F

from tests import models
from tests.awkward_rows import TS, at
from tests.helpers import (
    StreamJobHarness,
    to_multiset,
    make_df,
    split_rows,
    random_readings,
    with_proc_time,
)
from tests.test_streaming import fail_after_writing, make_single_sensor_readings
from tidewatch.jobs import sensor_clock, sensor_windows
from tidewatch.operators import timers
from tidewatch.plans.slicing import SliceBoundaries
from tidewatch.sources.readings import stream_readings
from tidewatch.streaming.clock import CLOCK, advance_processing_time, emit_due_rows
from tidewatch.streaming.job import StreamJob


def count_state_rows_on_return(spark, root, update_state):
    """Return, per batch, the row count of the ``held`` state when ``update_state(batch)`` returns."""
    row_counts = []

    def process_batch(batch):
        update_state(batch)
        row_counts.append(harness.carried("held"))

    def build_job(spark, landing, output, state):
        return StreamJob(stream_readings(spark, landing), process_batch, output, state)

    harness = StreamJobHarness(spark, root, build_job)
    harness.deliver(make_single_sensor_readings(1, 2, 9))
    return row_counts


def test_alarms_look_up_last_levels_without_extra_scan(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_clock.rising_level_alarms)
    harness.deliver(make_single_sensor_readings(1, 2))
    assert (
        0 < harness.passes_over(make_single_sensor_readings(3, 4, 5, first_seq=2)) <= 5
    )


def test_due_timers_are_read_only_after_cache_is_materialized(spark, tmp_path):
    def update_state(batch):
        emit_due_rows(batch, "held", advance_processing_time(batch), CLOCK)

    assert count_state_rows_on_return(spark, tmp_path, update_state) == [0]


def test_rising_timers_sample_once_and_prune_isolated_cancelled_rises(
    spark, monkeypatch
):
    plan_spy = Mock(wraps=SliceBoundaries.plan)
    running_spy = Mock(wraps=timers.running)
    monkeypatch.setattr(SliceBoundaries, "plan", plan_spy)
    monkeypatch.setattr(timers, "running", running_spy)
    alternating_df = make_df(spark, [(seq, "a", seq, seq % 2) for seq in range(40)])
    timestamped_df = alternating_df.withColumn("clock", F.timestamp_seconds("ts"))
    fired_df = timers.find_rising_level_timers(
        timestamped_df, ["id"], ["clock", "seq"], "vc", 5
    )
    assert to_multiset(fired_df, "seq") == to_multiset([(39,)])
    assert plan_spy.call_count == 1
    assert to_multiset(running_spy.call_args.args[0], "seq") == to_multiset(
        [(0,), (1,), (39,)]
    )


def test_alarms_handle_nulls_duplicates_empty_batches_and_failure(spark, tmp_path):
    readings = random_readings(seed=4, count=300, disorder=0)
    duplicates = readings[10:100:7]
    batch1, batch2, batch3, duplicate_batch = (
        [
            (seq, sensor_id, None, level, at(seconds))
            for seq, sensor_id, seconds, level in rows
        ]
        for rows in (*split_rows(readings, 120, 130), duplicates)
    )
    harness = StreamJobHarness(
        spark, tmp_path, sensor_clock.rising_level_alarms, seconds=3
    )
    harness.deliver(batch1 + duplicate_batch)
    fail_after_writing(harness.land(batch2))
    job = harness.run([[], batch3])
    alarms_df = job.read("alarms").select(
        "id", "armed_seq", F.unix_seconds("alarm_time") - TS
    )
    valid_rows = [row for row in readings + duplicates if None not in row]
    assert to_multiset(alarms_df) == to_multiset(models.rising_alarms(valid_rows, 3))
    assert to_multiset(job.read("readings"), "seq") == to_multiset(
        row[:1] for row in readings + duplicates
    )


def test_deduplication_scans_batch_at_most_twice(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.filter_resends)
    assert 0 < harness.passes_over(make_single_sensor_readings(1, 1, None, 2)) <= 2


def test_deduplication_handles_nulls_duplicates_empty_batches_and_failure(
    spark, tmp_path
):
    readings = random_readings(seed=2, count=300)
    readings = [
        (seq, sensor_id, ts if seq % 9 else None, vc)
        for seq, sensor_id, ts, vc in readings
    ]
    batch1, batch2, batch3 = split_rows(readings, 120, 130)
    batch1 += batch1[::5]
    null_ts_rows = [(-99, "a", None, 1)]
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.filter_resends, span=5)
    harness.deliver(with_proc_time(null_ts_rows))
    harness.deliver(with_proc_time(batch1))
    fail_after_writing(harness.land(with_proc_time(batch2)))
    job = harness.run([[], with_proc_time(batch3)])
    expected = models.classify_resends(null_ts_rows + batch1 + batch2 + batch3, 5)
    assert {row[4] for row in expected} == {"first", "repeat", "unchecked"}
    assert to_multiset(job.read("repeats")) == to_multiset(
        row for row in expected if row[4] == "repeat"
    )
    assert to_multiset(job.read("readings")) == to_multiset(
        row for row in expected if row[4] != "repeat"
    )


def test_out_of_order_readings_do_not_advance_watermark(spark, tmp_path, caplog):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.filter_resends, span=10)
    harness.deliver(make_single_sensor_readings(1, first_seq=5))
    job = harness.deliver(
        make_single_sensor_readings(1, 99, 99)
        + make_single_sensor_readings(1, first_seq=6)
    )
    assert to_multiset(job.read("repeats"), "seq", "first_seq") == to_multiset([(6, 5)])
    assert to_multiset(job.read("out_of_order"), "seq") == to_multiset(
        [(0,), (1,), (2,)]
    )
    assert job.marks == {"arrival": [6], "watermark": -9}
    assert "3 rows landed too late" in caplog.text


def test_trailing_totals_scan_batch_at_most_twice(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.trailing_level_totals)
    assert 0 < harness.passes_over(make_single_sensor_readings(1, 2, 9, 8)) <= 2


def test_trailing_totals_handle_nulls_duplicates_and_empty_batches(spark, tmp_path):
    readings = random_readings(seed=6, count=200)
    readings = [
        (seq, sensor_id, ts if seq % 9 else None, vc)
        for seq, sensor_id, ts, vc in readings
    ]
    harness = StreamJobHarness(spark, tmp_path, sensor_windows.trailing_level_totals)
    job = harness.run(split_rows(with_proc_time(readings), 90, 90))
    on_time_rows = models.without_late(
        [row for row in readings if row[2] is not None], 5
    )
    expected = []
    for sensor_rows in models.group_by_sensor(
        models.sort_by_event_time(on_time_rows)
    ).values():
        for previous, row in zip([None, *sensor_rows], sensor_rows):
            levels = [
                reading[3]
                for reading in (previous, row)
                if reading and reading[3] is not None
            ]
            expected.append((*row, len(levels), sum(levels) if levels else None))
    assert to_multiset(job.read("totals")) == to_multiset(expected)
